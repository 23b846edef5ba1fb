-- uses: reconcile_slices
SELECT patient_id, seriesdescription AS series_name, expected AS expected_num_images, stored AS downloaded_num_images
FROM reconcile_slices
WHERE reason = 'short'
