-- uses: scan_series_records
SELECT r.*, st.studyid
FROM scan_series_records r JOIN studies st USING (studyinstanceuid)
WHERE seriesinstanceuid <> ''
