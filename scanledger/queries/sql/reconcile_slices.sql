-- uses: expected_slices, downloaded_slices
SELECT patient_id, seriesdescription, expected, stored,
       CASE WHEN seriesdescription IS NULL THEN 'no_description'
            WHEN folder IS NULL THEN 'no_folder'
            WHEN expected IS NULL THEN 'no_count'
            ELSE ['short', 'exact', 'surplus'][sign(stored - expected) + 2] END AS reason,
       CASE WHEN reason IN ('no_folder', 'short') THEN 'failed'
            WHEN reason IN ('exact', 'surplus') THEN 'complete' END AS verdict
FROM expected_slices
LEFT JOIN downloaded_slices ON folder = if(seriesdescription = '', patient_id, patient_id || '/' || seriesdescription)
