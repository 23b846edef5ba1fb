-- uses: scan_study_records
SELECT studyid, count(DISTINCT studyinstanceuid) AS n_studies, count(DISTINCT nullif(patient_id, '')) AS n_patients,
       (SELECT count(*) FROM studies WHERE studyid = c.studyid) AS n_catalogued,
       (SELECT count(*) FROM series WHERE studyid = c.studyid) AS n_series,
       min(studyinstanceuid) AS first_uid
FROM (FROM studies UNION ALL BY NAME FROM scan_study_records) c
WHERE studyid <> '' AND studyinstanceuid <> ''
GROUP BY studyid
HAVING n_studies >= 2
