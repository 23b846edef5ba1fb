WITH reached AS (
    SELECT s.seriesinstanceuid, u.studyinstanceuid AS uid, u.patient_id AS patient_by_uid,
           count(i.studyid) AS studies_by_id,
           bool_or(i.studyinstanceuid = u.studyinstanceuid) AS among,
           count(DISTINCT i.patient_id) FILTER (i.patient_id IS DISTINCT FROM u.patient_id) AS other_patients
    FROM series s
    LEFT JOIN studies u ON u.studyinstanceuid = s.studyinstanceuid
    LEFT JOIN studies i ON i.studyid = s.studyid
    GROUP BY 1, 2, 3
)
SELECT seriesinstanceuid,
       CASE WHEN uid IS NULL AND studies_by_id = 0 THEN 'no_study'
            WHEN uid IS NULL THEN 'uid_unmatched'
            WHEN studies_by_id = 0 THEN 'id_unmatched'
            WHEN NOT among THEN 'different_study'
            WHEN studies_by_id > 1 THEN 'shared_id' END AS problem,
       studies_by_id, patient_by_uid, other_patients
FROM reached
WHERE problem IS NOT NULL
