-- uses: download_worklist
SELECT seriesinstanceuid, patient_id, studyinstanceuid, seriesdescription, numberofimages,
       CAST((row_number() OVER (ORDER BY seriesinstanceuid) - 1) % 3 AS INTEGER) AS shard
FROM download_worklist
ORDER BY seriesinstanceuid
LIMIT 200
