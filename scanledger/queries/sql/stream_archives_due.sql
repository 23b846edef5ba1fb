-- uses: patient_series
SELECT patient_id, count(*) AS total_series, format('{}__seriesCount{}.zip', patient_id, count(*)) AS archive_name,
       bool_or(download_status IS DISTINCT FROM 'complete') AS by_events
FROM patient_series
GROUP BY patient_id
HAVING bool_and(download_status IS NOT DISTINCT FROM 'complete'
                OR seriesinstanceuid IN (SELECT seriesinstanceuid FROM status_events WHERE status = 'complete'))
   AND archive_name NOT IN (SELECT file_name FROM archive_files WHERE NOT incomplete)
