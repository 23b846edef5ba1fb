-- Each series once for every study of a catalogued patient that has its studyid.
SELECT p.patient_id, se.*
FROM patients p JOIN studies st ON st.patient_id = p.patient_id JOIN series se ON se.studyid = st.studyid
