-- uses: download_worklist, transfer_outcomes, attempts, inbox_routes
WITH stored AS (
    SELECT seriesinstanceuid, count(*) AS files_stored, CAST(sum(length) AS BIGINT) AS bytes_stored
    FROM (SELECT DISTINCT ON (dest) *
          FROM inbox_routes SEMI JOIN download_worklist USING (seriesinstanceuid)
          WHERE dest IS NOT NULL
          ORDER BY received_at DESC, path DESC)
    GROUP BY 1
)
SELECT seriesinstanceuid, patient_id, coalesce(nullif(status, 'pending'), download_status) AS download_status,
       (SELECT count(*) FROM attempts a WHERE a.seriesinstanceuid = w.seriesinstanceuid) AS attempts,
       coalesce(exhausted, false) AS exhausted,
       coalesce(files_stored, 0) AS files_stored, coalesce(bytes_stored, 0) AS bytes_stored
FROM download_worklist w
JOIN series USING (seriesinstanceuid)
LEFT JOIN transfer_outcomes USING (seriesinstanceuid)
LEFT JOIN stored USING (seriesinstanceuid)
