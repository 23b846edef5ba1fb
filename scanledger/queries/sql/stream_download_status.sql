-- uses: newest_events
SELECT seriesinstanceuid, coalesce(status, download_status) AS download_status, ts AS status_ts, seq AS status_seq
FROM series LEFT JOIN newest_events USING (seriesinstanceuid)
