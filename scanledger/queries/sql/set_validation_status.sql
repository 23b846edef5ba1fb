-- uses: validation_targets, run
SELECT series_id, s.seriesinstanceuid, s.download_status, coalesce(verdict, s.validation) AS validation,
       if(verdict IS NULL, date_modified, now) AS date_modified, verdict IS NOT NULL AS updated
FROM run, series s LEFT JOIN validation_targets USING (series_id)
