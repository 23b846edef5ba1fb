-- uses: named_paths
SELECT layout, folder, count(DISTINCT seriesinstanceuid) AS n_series, count(*) AS n_files,
       count(DISTINCT name) FILTER (users > 1) AS name_clashes
FROM (SELECT *, count(DISTINCT seriesinstanceuid) OVER (PARTITION BY layout, folder, name) AS users
      FROM named_paths
      WHERE patient_id <> '' AND seriesdescription <> '' AND seriesinstanceuid <> '')
GROUP BY layout, folder
HAVING n_series >= 2
