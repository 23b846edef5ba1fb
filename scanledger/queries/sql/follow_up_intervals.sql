SELECT studyinstanceuid, patient_id, study_datetime, CAST(row_number() OVER visits AS INTEGER) AS visit,
       CAST(date_diff('day', lag(study_datetime) OVER visits, study_datetime) AS INTEGER) AS days_since_previous,
       CAST(date_diff('day', first(study_datetime) OVER visits, study_datetime) AS INTEGER) AS days_since_first,
       coalesce(total_series, 0) AS total_series, coalesce(downloaded = total_series, false) AS ready
FROM studies
LEFT JOIN (SELECT studyinstanceuid, count(*) AS total_series,
                  count(*) FILTER (download_status = 'complete') AS downloaded
           FROM series GROUP BY 1) USING (studyinstanceuid)
WHERE study_datetime IS NOT NULL
  AND patient_id IN (SELECT patient_id FROM patients
                     EXCEPT SELECT patient_id FROM cohort_allowlist WHERE reason = 'phantom')
WINDOW visits AS (PARTITION BY patient_id ORDER BY study_datetime, studyinstanceuid)
