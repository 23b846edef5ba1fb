-- uses: cohort_filter, run
SELECT patient_id,
       if(seq IS NULL, p.patient_name, r.patient_name) AS patient_name,
       if(seq IS NULL, p.patient_sex, r.patient_sex) AS patient_sex,
       coalesce(p.date_created, now) AS date_created,
       if(seq IS NULL, p.date_modified, now) AS date_modified,
       CASE WHEN seq IS NULL THEN 'kept' WHEN p.date_created IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       seq
FROM run, patients p
FULL JOIN (SELECT DISTINCT ON (patient_id) * FROM cohort_filter ORDER BY seq DESC) r USING (patient_id)
