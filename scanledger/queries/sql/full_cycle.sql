-- uses: synced_records, transfer_outcomes, inbox_routes, files
WITH p AS (
    SELECT record_key AS patient_id FROM synced_records WHERE level = 'PATIENT'
), st AS (
    SELECT record_key AS study_uid, patient_id, studyid
    FROM synced_records JOIN p ON parent_key = patient_id WHERE level = 'STUDY'
), se AS (
    SELECT record_key AS seriesinstanceuid, r.studyid, label AS description, numberofimages, validation,
           coalesce(download_status, '') = '' AND study_uid IS NOT NULL AS was_pending,
           if(was_pending, o.status, download_status) IS NOT DISTINCT FROM 'complete' AS downloaded
    FROM synced_records r
    LEFT JOIN st ON parent_key = study_uid
    LEFT JOIN transfer_outcomes o ON o.seriesinstanceuid = record_key
    WHERE level = 'SERIES'
), received AS (
    SELECT DISTINCT ON (dest) dest AS path, coalesce(number_of_frames, 1) AS slices, split(dest, '/') AS segments
    FROM inbox_routes i JOIN se USING (seriesinstanceuid)
    WHERE was_pending AND dest IS NOT NULL
    ORDER BY received_at DESC, i.path DESC
), tree AS (
    SELECT path, slices FROM received UNION ALL SELECT path, slices FROM files ANTI JOIN received USING (path)
), folders AS (
    SELECT folder, coalesce(sum(slices), 0) AS stored
    FROM (SELECT path AS folder FROM stored_files WHERE is_dir
          UNION SELECT array_to_string(segments[:unnest(range(1, len(segments)))], '/') FROM received)
    LEFT JOIN tree ON regexp_replace(path, '/?[^/]*$', '') = folder AND path LIKE '%.dcm'
    GROUP BY folder
), failed AS (
    SELECT seriesinstanceuid
    FROM (SELECT patient_id, description, sum(numberofimages) AS expected
          FROM st JOIN se USING (studyid)
          WHERE downloaded AND coalesce(validation, '') = ''
          GROUP BY ALL)
    LEFT JOIN folders ON folder = if(description = '', patient_id, patient_id || '/' || description)
    JOIN st USING (patient_id)
    RIGHT JOIN se USING (studyid, description)
    GROUP BY seriesinstanceuid, validation
    HAVING coalesce(bool_or(folder IS NULL OR stored < expected) FILTER (patient_id IS NOT NULL), validation = 'failed')
), totals AS (
    SELECT patient_id, count(seriesinstanceuid) AS total_series, count(*) FILTER (downloaded) AS series_downloaded,
           count(*) FILTER (seriesinstanceuid IN (FROM failed)) AS series_failed, count(*) AS inventory_rows
    FROM p LEFT JOIN st USING (patient_id) LEFT JOIN se USING (studyid)
    GROUP BY patient_id
), zips AS (
    SELECT patient_id, format('{}__seriesCount{}.zip', patient_id, total_series) AS archive_name,
           count(path) AS archived_files
    FROM totals
    JOIN folders ON folder = patient_id
    LEFT JOIN tree ON split_part(path, '/', 1) = split_part(patient_id, '/', 1) AND starts_with(path, patient_id || '/')
    WHERE total_series > 0 AND series_downloaded = total_series
      AND archive_name NOT IN (SELECT file_name FROM archive_files WHERE NOT incomplete)
    GROUP BY ALL
)
SELECT patient_id, total_series, series_downloaded, series_failed, archive_name, archived_files, inventory_rows
FROM totals LEFT JOIN zips USING (patient_id)
