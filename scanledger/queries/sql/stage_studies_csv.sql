-- uses: studies_of_known_patients
SELECT studyid AS "StudyID", patient_id AS "PatientID", datetime_text AS "StudyDatetime",
       studyinstanceuid AS "StudyInstanceUID", nullif(accession_number, '') AS "AccessionNumber"
FROM studies_of_known_patients
