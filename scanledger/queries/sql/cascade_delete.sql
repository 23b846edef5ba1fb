WITH p AS (
    SELECT patient_id,
           if(patient_id IN (SELECT target_key FROM delete_requests WHERE level = 'PATIENT'), 'requested', 'kept')
               AS fate
    FROM patients
), st AS (
    SELECT studyinstanceuid, studyid,
           CASE WHEN studyinstanceuid IN (SELECT target_key FROM delete_requests WHERE level = 'STUDY') THEN 'requested'
                WHEN patient_id IN (SELECT patient_id FROM p WHERE fate <> 'kept') THEN 'cascaded'
                ELSE 'kept' END AS fate
    FROM studies
)
SELECT 'patients' AS table_name, patient_id AS record_key, fate FROM p
UNION ALL
SELECT 'studies', studyinstanceuid, fate FROM st
UNION ALL
SELECT 'series', seriesinstanceuid,
       if(studyinstanceuid IN (SELECT studyinstanceuid FROM st WHERE fate <> 'kept')
          OR studyid IN (SELECT studyid FROM st EXCEPT SELECT studyid FROM st WHERE fate = 'kept'), 'cascaded', 'kept')
FROM series
