-- uses: files
SELECT path,
       CASE WHEN error IS NOT NULL THEN 'unreadable'
            WHEN coalesce(f.seriesinstanceuid, '') = '' THEN 'no_series_uid'
            WHEN series_id IS NULL THEN 'unknown_series'
            WHEN st.patient_id IS NULL THEN 'no_owner'
            WHEN f.patient_id IS DISTINCT FROM st.patient_id THEN 'wrong_patient'
            WHEN folder <> concat_ws('/', st.patient_id, nullif(coalesce(s.seriesdescription, 'Unknown_Series'), ''))
                THEN 'wrong_folder'
            WHEN download_status IS DISTINCT FROM 'complete' THEN 'not_complete' END AS problem,
       f.seriesinstanceuid, st.patient_id AS catalog_patient
FROM files f LEFT JOIN series s USING (seriesinstanceuid) LEFT JOIN studies st USING (studyinstanceuid)
WHERE name ILIKE '%.dcm' AND problem IS NOT NULL
