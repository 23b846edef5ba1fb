SELECT patient_id, count(*) AS n_studies, count(dose) AS n_with_dose, round(sum(dose), 9) AS total_dlp,
       max(dose) AS max_dlp
FROM (SELECT patient_id, studyinstanceuid,
             max(try_cast(regexp_extract(comments_on_radiation_dose, 'DLP=(\d+(\.\d+)?)', 1) AS DOUBLE)) AS dose
      FROM patients JOIN studies USING (patient_id) LEFT JOIN series USING (studyinstanceuid)
      GROUP BY ALL)
GROUP BY patient_id
