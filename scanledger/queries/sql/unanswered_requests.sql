WITH answers AS (
    SELECT *, max(run_id) FILTER (status = 0) OVER request AS last_success_run
    FROM (SELECT DISTINCT seq, run_id, level, query_key, status FROM responses)
    WINDOW request AS (PARTITION BY level, query_key)
    QUALIFY run_id = max(run_id) OVER request
)
SELECT level, query_key,
       CASE WHEN count(seq) = 0 THEN 'no_response'
            WHEN bool_or(status NOT IN (65280, 65281)) THEN 'failed'
            ELSE 'cut_short' END AS state,
       run_id, count(*) FILTER (status IN (65280, 65281)) AS n_matches, last_success_run
FROM (SELECT 'STUDY' AS level, patient_id AS query_key FROM patients
      UNION ALL SELECT 'SERIES', studyinstanceuid FROM studies)
LEFT JOIN answers USING (level, query_key)
GROUP BY level, query_key, run_id, last_success_run
HAVING count(*) FILTER (status = 0) = 0
