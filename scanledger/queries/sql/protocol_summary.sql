WITH scans AS (
    SELECT coalesce(nullif(institutionname, ''), '(none)') AS institution,
           coalesce(nullif(protocol_name, ''), '(none)') AS protocol,
           CAST(year(series_datetime) AS INTEGER) AS scan_year, studyinstanceuid,
           if(isfinite(slice_thickness), slice_thickness, NULL) AS thickness, kvp, convolution_kernel AS kernel
    FROM series
    WHERE modality = 'CT' AND series_datetime IS NOT NULL
)
SELECT institution, protocol, scan_year, count(*) AS n_series, count(DISTINCT studyinstanceuid) AS n_studies,
       min(thickness) AS min_thickness, median(thickness) AS median_thickness, max(thickness) AS max_thickness,
       avg(kvp) FILTER (isfinite(kvp)) AS mean_kvp,
       first(kernel ORDER BY uses DESC, kernel) FILTER (kernel <> '') AS top_kernel
FROM (SELECT *, count(*) OVER (PARTITION BY institution, protocol, scan_year, kernel) AS uses FROM scans)
GROUP BY institution, protocol, scan_year
