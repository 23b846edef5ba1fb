-- uses: pending_download
SELECT seriesinstanceuid, seriesdescription, patient_id, studyinstanceuid, numberofimages
FROM pending_download JOIN studies USING (studyinstanceuid) SEMI JOIN patients USING (patient_id)
