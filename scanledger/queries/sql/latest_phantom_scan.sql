WITH scans AS (
    SELECT seriesinstanceuid, patient_id, institutionname, series_datetime,
           patient_id IN (SELECT patient_id FROM cohort_allowlist WHERE reason = 'phantom') AS is_phantom
    FROM series JOIN studies USING (studyinstanceuid)
    WHERE modality = 'CT' AND series_datetime IS NOT NULL AND institutionname <> '' AND patient_id IS NOT NULL
), phantoms AS (
    SELECT institutionname, series_datetime AS phantom_datetime, max(seriesinstanceuid) AS phantom_uid
    FROM scans WHERE is_phantom GROUP BY ALL
)
SELECT seriesinstanceuid, patient_id, phantom_uid, phantom_datetime,
       CAST(date_diff('day', phantom_datetime, series_datetime) AS INTEGER) AS age_days
FROM scans s ASOF LEFT JOIN phantoms p ON p.institutionname = s.institutionname AND series_datetime >= phantom_datetime
WHERE NOT is_phantom
