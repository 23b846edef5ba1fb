SELECT p.patient_id, p.patient_name, p.patient_sex,
       st.studyid AS "Studies__studyid", st.patient_id AS "Studies__patient_id",
       st.study_datetime AS "Studies__study_datetime", st.studyinstanceuid AS "Studies__studyinstanceuid",
       st.accession_number AS "Studies__accession_number",
       COLUMNS(se.*) AS 'Series__\0'
FROM patients p
LEFT JOIN studies st ON st.patient_id = p.patient_id
LEFT JOIN (SELECT series_id, studyid, seriesinstanceuid, series_datetime, seriesnumber, modality, institutionname,
                  institutionaldepartmentname, seriesdescription, bodypartexamined, numberofimages
           FROM series) se ON se.studyid = st.studyid
