-- uses: scan_patient_records, scan_study_records, scan_series_records
WITH pairs AS (
    (SELECT DISTINCT ON (patient_id) 'PATIENT' AS level, patient_id AS record_key, seq, to_json(t) AS old,
           to_json(r) AS new
     FROM patients t JOIN scan_patient_records r USING (patient_id) ORDER BY seq DESC)
    UNION ALL
    (SELECT DISTINCT ON (studyinstanceuid) 'STUDY', studyinstanceuid, seq, to_json(t), to_json(r)
     FROM studies t JOIN scan_study_records r USING (studyinstanceuid) ORDER BY seq DESC)
    UNION ALL
    (SELECT DISTINCT ON (seriesinstanceuid) 'SERIES', seriesinstanceuid, seq, to_json(t), to_json(r)
     FROM series t JOIN scan_series_records r USING (seriesinstanceuid) ORDER BY seq DESC)
), cells AS (
    SELECT *, unnest(list_intersect(json_keys(old), json_keys(new))) AS name FROM pairs
)
SELECT level, record_key, seq, string_agg(name, ',' ORDER BY name) AS changed_columns,
       CAST(count(*) FILTER (json_extract_string(new, name) IS NULL) AS INTEGER) AS n_erased
FROM cells
WHERE json_extract_string(old, name) IS DISTINCT FROM json_extract_string(new, name)
GROUP BY level, record_key, seq
