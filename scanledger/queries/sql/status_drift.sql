-- uses: newest_events, transfer_outcomes
SELECT seriesinstanceuid,
       if(series_id IS NULL, 'unknown', coalesce(nullif(download_status, ''), 'pending')) AS catalog_status,
       coalesce(e.status, 'pending') AS event_status,
       coalesce(a.status, 'pending') AS attempt_status,
       CASE WHEN catalog_status = event_status THEN 'attempts'
            WHEN catalog_status = attempt_status THEN 'events'
            WHEN event_status = attempt_status THEN 'catalog'
            ELSE 'all' END AS odd_one
FROM series FULL JOIN newest_events e USING (seriesinstanceuid) FULL JOIN transfer_outcomes a USING (seriesinstanceuid)
WHERE NOT (catalog_status = event_status AND event_status = attempt_status)
