-- uses: archive_name, complete_patients
SELECT n.*, CASE incomplete WHEN true THEN 'incomplete' WHEN false THEN 'present' ELSE 'missing' END AS state,
       state <> 'present' AS due
FROM archive_name n SEMI JOIN complete_patients USING (patient_id) LEFT JOIN archive_files ON file_name = n.archive_name
