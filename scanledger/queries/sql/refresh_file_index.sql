-- uses: list_image_files, inbox_headers
SELECT path, is_dir, l.length, patient_id, seriesdescription, seriesinstanceuid, sopinstanceuid, instance_number,
       number_of_frames, error
FROM list_image_files l LEFT JOIN inbox_headers USING (path)
