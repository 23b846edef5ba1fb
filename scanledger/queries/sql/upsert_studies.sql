-- uses: studies_of_known_patients, run
SELECT studyinstanceuid,
       coalesce(s.studyid, r.studyid) AS studyid,
       if(seq IS NULL, s.patient_id, r.patient_id) AS patient_id,
       if(seq IS NULL, s.study_datetime, r.study_datetime) AS study_datetime,
       if(seq IS NULL, s.accession_number, r.accession_number) AS accession_number,
       coalesce(s.date_created, now) AS date_created,
       if(seq IS NULL, s.date_modified, now) AS date_modified,
       CASE WHEN seq IS NULL THEN 'kept' WHEN s.date_created IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       seq
FROM run, studies s
FULL JOIN (SELECT DISTINCT ON (studyinstanceuid) * FROM studies_of_known_patients ORDER BY seq DESC) r
    USING (studyinstanceuid)
