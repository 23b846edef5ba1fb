-- uses: inbox_headers
SELECT path, length, error IS NULL AS readable, patient_id, seriesdescription, seriesinstanceuid, sopinstanceuid,
       number_of_frames, error
FROM inbox_headers
