-- uses: unanswered_requests
WITH wanted AS (
    SELECT *, (SELECT max(run_id) FROM responses r
               WHERE r.level = w.level AND r.query_key = w.query_key AND status = 0) AS last_success_run
    FROM (SELECT 'STUDY' AS level, patient_id AS query_key FROM patients
          UNION ALL SELECT 'SERIES', studyinstanceuid FROM studies) w
)
SELECT level, query_key, coalesce(state, 'answered') AS state, w.last_success_run,
       (row_number() OVER (ORDER BY w.last_success_run NULLS FIRST, level, query_key) - 1) // 700 AS minute
FROM wanted w LEFT JOIN unanswered_requests USING (level, query_key)
