-- uses: files
SELECT s.seriesinstanceuid, f.folder, s.numberofimages AS expected,
       CAST(coalesce(sum(slices) FILTER (f.seriesinstanceuid = s.seriesinstanceuid), 0) AS BIGINT) AS own_slices,
       CAST(sum(slices) AS BIGINT) AS folder_slices, s.validation
FROM series s
JOIN studies st USING (studyinstanceuid)
JOIN files f ON f.folder = if(s.seriesdescription = '', st.patient_id, st.patient_id || '/' || s.seriesdescription)
WHERE download_status = 'complete' AND f.name LIKE '%.dcm'
GROUP BY s.seriesinstanceuid, f.folder, s.numberofimages, s.validation
HAVING own_slices < expected AND folder_slices >= expected
