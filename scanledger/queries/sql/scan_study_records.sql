-- uses: matches
SELECT seq, record_key AS studyinstanceuid, tags['StudyID'] AS studyid, query_key AS patient_id,
       record_datetime AS study_datetime, tags['AccessionNumber'] AS accession_number,
       CASE WHEN tags['StudyDate'] <> '' AND tags['StudyTime'] <> '' THEN tags['StudyDate'] || ' ' || tags['StudyTime']
            WHEN tags['StudyDate'] <> '' THEN tags['StudyDate']
            WHEN tags['StudyTime'] <> '' THEN tags['StudyTime'] END AS datetime_text
FROM matches
WHERE level = 'STUDY'
