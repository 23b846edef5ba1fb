-- uses: files
WITH named AS (
    SELECT *, split(file_name, '__seriesCount') AS parts,
           len(parts) = 2 AND parts[1] <> '' AND regexp_full_match(parts[2], '\d{1,9}\.zip') AS is_valid,
           CASE WHEN is_valid THEN parts[1] END AS patient_id,
           CASE WHEN is_valid THEN CAST(parts[2][:-5] AS INTEGER) END AS series_count
    FROM archive_files
), newer AS (
    SELECT file_name, count(f.path) AS newer_files
    FROM named a
    LEFT JOIN files f ON split_part(f.path, '/', 1) = split_part(a.patient_id, '/', 1)
                     AND starts_with(f.path, a.patient_id || '/') AND f.modified_at > a.modified_at
    WHERE is_valid
    GROUP BY file_name
)
SELECT file_name, patient_id, series_count,
       CASE WHEN NOT is_valid THEN 'bad_name'
            WHEN incomplete THEN 'incomplete'
            WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
            WHEN EXISTS (FROM named b WHERE b.patient_id = a.patient_id AND b.series_count > a.series_count
                                        AND NOT b.incomplete) THEN 'superseded'
            WHEN newer_files > 0 THEN 'stale'
            ELSE 'current' END AS state,
       newer_files
FROM named a LEFT JOIN newer USING (file_name)
