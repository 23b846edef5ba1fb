-- uses: matches
SELECT seq, record_key AS patient_id, tags['PatientName'] AS patient_name, tags['PatientSex'] AS patient_sex
FROM matches
WHERE level = 'PATIENT'
