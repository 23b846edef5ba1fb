-- uses: newest_events, run
SELECT series_id, seriesinstanceuid, coalesce(status, download_status) AS download_status, validation,
       if(seq IS NULL, date_modified, now) AS date_modified, seq IS NOT NULL AS updated
FROM run, series LEFT JOIN newest_events USING (seriesinstanceuid)
