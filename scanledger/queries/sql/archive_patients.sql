-- uses: archives_due, files
SELECT d.patient_id, total_series, d.archive_name,
       if(d.patient_id IN (SELECT path FROM stored_files WHERE is_dir), 'written', 'no_folder') AS outcome,
       count(f.path) AS n_files, CAST(coalesce(sum(octet_length(f.content)), 0) AS BIGINT) AS n_bytes,
       min(f.path) AS first_member, max(f.path) AS last_member
FROM archives_due d
LEFT JOIN stored_files home ON home.is_dir AND home.path = d.patient_id
LEFT JOIN files f ON split_part(f.path, '/', 1) = split_part(home.path, '/', 1)
                 AND starts_with(f.path, home.path || '/')
WHERE due
GROUP BY d.patient_id, total_series, d.archive_name
