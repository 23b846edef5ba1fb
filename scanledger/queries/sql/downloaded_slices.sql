-- uses: files
SELECT d.path AS folder, CAST(coalesce(sum(f.slices), 0) AS BIGINT) AS stored
FROM stored_files d LEFT JOIN files f ON f.folder = d.path AND f.name LIKE '%.dcm'
WHERE d.is_dir
GROUP BY d.path
