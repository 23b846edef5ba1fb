-- uses: scan_patient_records, scan_study_records, scan_series_records
WITH p AS (
    SELECT patient_id FROM patients UNION SELECT patient_id FROM scan_patient_records WHERE patient_id <> ''
), st AS (
    SELECT *, false AS waiting FROM studies
    UNION ALL BY NAME
    (SELECT DISTINCT ON (studyinstanceuid) *, true AS waiting
     FROM scan_study_records ANTI JOIN studies USING (studyinstanceuid)
     WHERE studyinstanceuid <> '' ORDER BY seq DESC)
), se AS (
    SELECT *, false AS waiting FROM series
    UNION ALL BY NAME
    (SELECT DISTINCT ON (seriesinstanceuid) *, true AS waiting
     FROM scan_series_records ANTI JOIN series USING (seriesinstanceuid)
     WHERE seriesinstanceuid <> '' ORDER BY seq DESC)
), cells AS (
    SELECT * FROM (SELECT 'studies' AS table_name, studyinstanceuid AS record_key, waiting,
                          studyid, patient_id, studyinstanceuid, accession_number FROM st)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_key, waiting))))
    UNION ALL
    SELECT * FROM (SELECT 'series' AS table_name, seriesinstanceuid AS record_key, waiting,
                          studyid, studyinstanceuid, seriesinstanceuid, bodypartexamined, modality, download_status,
                          institutionname, institutionaldepartmentname, seriesdescription FROM se)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, record_key, waiting))))
), breaches AS (
    SELECT *, 'null_key' AS rule FROM cells
    WHERE table_name = 'studies' AND column_name = 'studyid' AND value IS NULL
    UNION ALL
    SELECT *, 'duplicate_key' FROM cells
    WHERE table_name = 'studies' AND column_name = 'studyid' AND (SELECT count(*) FROM st WHERE studyid = value) > 1
    UNION ALL
    SELECT *, 'orphan' FROM cells
    WHERE value IS NOT NULL
      AND CASE table_name || '.' || column_name
              WHEN 'studies.patient_id' THEN NOT EXISTS (FROM p WHERE patient_id = value)
              WHEN 'series.studyid' THEN NOT EXISTS (FROM st WHERE studyid = value)
              WHEN 'series.studyinstanceuid' THEN NOT EXISTS (FROM st WHERE studyinstanceuid = value) END
    UNION ALL
    SELECT *, 'too_long' FROM cells
    WHERE length(value) > CASE WHEN column_name IN ('modality', 'download_status') THEN 16
                               WHEN column_name LIKE 'institution%' OR column_name = 'seriesdescription' THEN 255
                               WHEN table_name = 'studies' OR column_name <> 'studyinstanceuid' THEN 64 END
)
SELECT table_name, record_key, rule, column_name, waiting FROM breaches
