-- Every record of the catalog after a sync of all three levels, each seeing the one above.
-- uses: upsert_patients, require_keys, scan_series_records
WITH new_studies AS (
    SELECT 'STUDY' AS level, studyinstanceuid AS record_key,
           if(seq IS NULL, s.patient_id, r.patient_id) AS parent_key,
           if(seq IS NULL, s.accession_number, r.accession_number) AS label,
           if(seq IS NULL, s.study_datetime, r.study_datetime) AS record_datetime,
           coalesce(s.studyid, r.studyid) AS studyid, seq, s.date_created IS NULL AS is_new
    FROM studies s
    FULL JOIN (SELECT DISTINCT ON (studyinstanceuid) *
               FROM require_keys SEMI JOIN upsert_patients USING (patient_id)
               ORDER BY seq DESC) r USING (studyinstanceuid)
), new_series AS (
    SELECT 'SERIES' AS level, seriesinstanceuid AS record_key,
           if(seq IS NULL, s.studyinstanceuid, r.studyinstanceuid) AS parent_key,
           if(seq IS NULL, s.seriesdescription, r.seriesdescription) AS label,
           if(seq IS NULL, s.series_datetime, r.series_datetime) AS record_datetime,
           if(seq IS NULL, s.studyid, r.studyid) AS studyid,
           if(seq IS NULL, s.numberofimages, r.numberofimages) AS numberofimages,
           download_status, validation, seq, s.date_created IS NULL AS is_new
    FROM series s
    FULL JOIN (SELECT DISTINCT ON (seriesinstanceuid) m.*, st.studyid
               FROM scan_series_records m JOIN new_studies st ON m.studyinstanceuid = st.record_key
               WHERE seriesinstanceuid <> ''
               ORDER BY m.seq DESC) r USING (seriesinstanceuid)
)
SELECT 'PATIENT' AS level, patient_id AS record_key, patient_name AS label, seq, action = 'inserted' AS is_new
FROM upsert_patients
UNION ALL BY NAME FROM new_studies
UNION ALL BY NAME FROM new_series
