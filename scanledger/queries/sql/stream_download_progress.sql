-- uses: patient_series, newest_events
SELECT patient_id, count(*) AS total_series,
       count(*) FILTER (coalesce(status, download_status) = 'complete') AS series_downloaded,
       CAST((20000 * series_downloaded + total_series) // (2 * total_series) * 0.01 AS DECIMAL(5, 2))
           AS percentage_downloaded
FROM patient_series LEFT JOIN newest_events USING (seriesinstanceuid)
GROUP BY patient_id
