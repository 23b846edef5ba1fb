-- uses: synced_records
SELECT level, record_key, parent_key, label, record_datetime, studyid, numberofimages, download_status,
       CASE WHEN is_new THEN 'inserted' WHEN seq IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM synced_records
