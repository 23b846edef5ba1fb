SELECT s.seq AS start_seq, s.seriesinstanceuid, s.ts AS started_at, min(c.ts) AS completed_at,
       date_diff('microsecond', s.ts, min(c.ts)) / 1e6 AS wait_seconds, min(c.ts) IS NULL AS timed_out
FROM status_events s
LEFT JOIN status_events c ON c.seriesinstanceuid = s.seriesinstanceuid AND c.status = 'complete'
                         AND c.ts BETWEEN s.ts AND s.ts + INTERVAL 3000 SECONDS
WHERE s.status = 'in_progress'
GROUP BY s.seq, s.seriesinstanceuid, s.ts
