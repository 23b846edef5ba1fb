-- uses: scan_study_records
WITH RECURSIVE holds AS (
    SELECT DISTINCT patient_id, studyinstanceuid
    FROM (FROM studies UNION ALL BY NAME FROM scan_study_records)
    WHERE patient_id <> '' AND studyinstanceuid <> ''
), reach(patient_id, other) AS (
    SELECT patient_id, patient_id
    FROM (SELECT patient_id FROM holds UNION SELECT patient_id FROM patients WHERE patient_id <> '')
    UNION
    SELECT r.patient_id, b.patient_id
    FROM reach r JOIN holds a ON a.patient_id = r.other JOIN holds b USING (studyinstanceuid)
)
SELECT r.patient_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT studyinstanceuid) AS group_studies,
       r.patient_id IN (SELECT patient_id FROM patients) AS in_catalog
FROM reach r LEFT JOIN holds h ON h.patient_id = r.other
GROUP BY r.patient_id
