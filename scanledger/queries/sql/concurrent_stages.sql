-- uses: synced_records, newest_events, received_tree, files
WITH progress AS (
    SELECT p.record_key AS patient_id, count(*) AS total_series,
           count(*) FILTER (coalesce(e.status, se.download_status) = 'complete') AS series_downloaded,
           CAST((20000 * series_downloaded + total_series) // (2 * total_series) * 0.01 AS DECIMAL(5, 2))
               AS percentage_downloaded
    FROM synced_records p
    JOIN synced_records st ON st.level = 'STUDY' AND st.parent_key = p.record_key
    JOIN synced_records se ON se.level = 'SERIES' AND se.studyid = st.studyid
    LEFT JOIN newest_events e ON e.seriesinstanceuid = se.record_key
    WHERE p.level = 'PATIENT'
    GROUP BY p.record_key
), folders AS (
    SELECT path FROM stored_files WHERE is_dir
    UNION SELECT array_to_string(split(dest, '/')[:unnest(range(1, len(split(dest, '/'))))], '/') FROM received_tree
), zips AS (
    SELECT patient_id, format('{}__seriesCount{}.zip', patient_id, total_series) AS archive_name,
           count(path) AS archived_files
    FROM progress
    LEFT JOIN (SELECT path FROM files UNION SELECT dest FROM received_tree)
        ON split_part(path, '/', 1) = split_part(patient_id, '/', 1) AND starts_with(path, patient_id || '/')
    WHERE series_downloaded = total_series AND patient_id IN (FROM folders)
      AND archive_name NOT IN (SELECT file_name FROM archive_files WHERE NOT incomplete)
    GROUP BY ALL
)
SELECT * FROM progress LEFT JOIN zips USING (patient_id)
