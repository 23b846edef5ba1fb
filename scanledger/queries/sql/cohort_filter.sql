-- uses: scan_patient_records, cohort_screening
SELECT * FROM scan_patient_records WHERE patient_id IN (SELECT patient_id FROM cohort_screening WHERE in_cohort)
