-- uses: matches
WITH reported AS (
    SELECT record_key AS patient_id, count(*) AS n_matches, min(received_at) AS first_seen
    FROM matches WHERE level = 'PATIENT' GROUP BY 1
), decided AS (
    SELECT *,
           CASE WHEN patient_id IN (SELECT patient_id FROM cohort_allowlist) THEN 'allow_list'
                WHEN length(patient_id) <= 5 THEN 'too_short'
                WHEN patient_id[5] <> '-' THEN 'no_dash'
                WHEN NOT regexp_full_match(patient_id[1:4], ' *[+-]?\d+ *') THEN 'not_a_number'
                WHEN try_cast(patient_id[1:4] AS INTEGER) >= 5000 THEN 'over_limit'
                ELSE 'pattern' END AS decision
    FROM reported FULL JOIN patients USING (patient_id)
)
SELECT patient_id, decision, decision IN ('allow_list', 'pattern') AS in_cohort,
       date_created IS NOT NULL AS in_catalog, coalesce(n_matches, 0) AS n_matches, first_seen
FROM decided
WHERE patient_id <> ''
