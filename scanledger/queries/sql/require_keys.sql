-- uses: scan_study_records
SELECT * FROM scan_study_records WHERE studyid <> '' AND patient_id <> '' AND studyinstanceuid <> ''
