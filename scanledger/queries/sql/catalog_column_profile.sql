WITH cells AS (
    SELECT 'patients' AS table_name, column_name, value
    FROM patients UNPIVOT INCLUDE NULLS (value FOR column_name IN (patient_id, patient_name, patient_sex))
    UNION ALL
    SELECT 'studies', column_name, value
    FROM studies UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        studyinstanceuid, studyid, patient_id, accession_number))
    UNION ALL
    SELECT 'series', column_name, value
    FROM series UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        studyid, seriesinstanceuid, modality, institutionname, institutionaldepartmentname, seriesdescription,
        bodypartexamined, download_status, studyinstanceuid, validation, comments_on_radiation_dose,
        convolution_kernel, protocol_name, detector_configuration, aice, aidr_3d_estd, patient_comments, scan_options))
), tops AS (
    SELECT DISTINCT ON (table_name, column_name) table_name, column_name, value AS top_value, count(*) AS top_count
    FROM cells WHERE value <> '' GROUP BY 1, 2, 3 ORDER BY top_count DESC, top_value
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty, count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS n_padded,
       count(DISTINCT value) AS n_distinct, CAST(max(length(value)) AS INTEGER) AS max_length,
       any_value(top_value) AS top_value, coalesce(any_value(top_count), 0) AS top_count
FROM cells LEFT JOIN tops USING (table_name, column_name)
GROUP BY table_name, column_name
