SELECT ['pair', 'institution', 'modality', 'all'][grouping(institution, modality) + 1] AS scope, institution, modality,
       count(*) AS total_series,
       count(*) FILTER (coalesce(download_status, '') = '') AS pending,
       count(*) FILTER (download_status = 'in_progress') AS in_progress,
       count(*) FILTER (download_status = 'complete') AS downloaded,
       count(*) FILTER (validation = 'failed') AS failed_validation,
       CAST(coalesce(sum(numberofimages) FILTER (download_status IS DISTINCT FROM 'complete'), 0) AS BIGINT)
           AS images_left,
       CAST((20000 * downloaded + total_series) // nullif(2 * total_series, 0) * 0.01 AS DECIMAL(5, 2))
           AS percentage_downloaded
FROM (SELECT * REPLACE (coalesce(nullif(modality, ''), '(none)') AS modality),
             coalesce(nullif(institutionname, ''), '(none)') AS institution
      FROM series)
GROUP BY CUBE (institution, modality)
