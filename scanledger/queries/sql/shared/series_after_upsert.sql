-- The series table after a sync. A new series may get any unused id, so it has none here.
-- uses: attach_study_id, run
WITH newest AS (SELECT DISTINCT ON (seriesinstanceuid) * EXCLUDE (bad_columns) FROM attach_study_id ORDER BY seq DESC)
SELECT *, 'kept' AS action FROM series ANTI JOIN newest USING (seriesinstanceuid)
UNION ALL BY NAME
SELECT r.*, s.series_id, s.download_status, s.validation, coalesce(s.date_created, now) AS date_created,
       now AS date_modified, if(s.series_id IS NULL, 'inserted', 'updated') AS action
FROM run, newest r LEFT JOIN series s USING (seriesinstanceuid)
