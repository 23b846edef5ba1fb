-- uses: matches
WITH asked AS (
    SELECT c.level, record_key, parent_key, max(run_id) AS run_id
    FROM (SELECT 'STUDY' AS level, studyinstanceuid AS record_key, patient_id AS parent_key FROM studies
          UNION ALL SELECT 'SERIES', seriesinstanceuid, studyinstanceuid FROM series) c
    JOIN responses r ON r.level = c.level AND r.query_key = c.parent_key AND r.status = 0
    GROUP BY ALL
)
SELECT *, (SELECT max(run_id) FROM matches m WHERE m.level = a.level AND m.record_key = a.record_key) AS last_seen_run
FROM asked a
WHERE NOT EXISTS (FROM matches m WHERE m.level = a.level AND m.record_key = a.record_key
                                   AND m.query_key = a.parent_key AND m.run_id = a.run_id)
