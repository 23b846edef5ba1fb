-- uses: layout_plans
SELECT layout, src AS path, patient_id, seriesdescription, seriesinstanceuid,
       nullif(skip_reason, 'unsafe_path') AS skip_reason
FROM layout_plans
WHERE tree = 'stored'
