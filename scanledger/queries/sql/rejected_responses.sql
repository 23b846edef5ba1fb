-- uses: matches, cohort_filter, synced_records
SELECT * FROM (
    SELECT seq, level, query_key, record_key,
           CASE WHEN coalesce(record_key, '') = '' THEN 'missing_key'
                WHEN level = 'PATIENT' AND seq NOT IN (SELECT seq FROM cohort_filter) THEN 'outside_cohort'
                WHEN level = 'STUDY' AND coalesce(tags['StudyID'], '') = '' THEN 'missing_study_id'
                WHEN level = 'STUDY' AND NOT EXISTS (
                    FROM synced_records r WHERE r.level = 'PATIENT' AND r.record_key = nullif(m.query_key, '')
                ) THEN 'unknown_patient'
                WHEN level = 'SERIES' AND NOT EXISTS (
                    FROM synced_records r WHERE r.level = 'STUDY' AND r.record_key = m.query_key
                ) THEN 'unknown_study' END AS reason
    FROM matches m
    WHERE level IN ('PATIENT', 'STUDY', 'SERIES'))
WHERE reason IS NOT NULL
