-- uses: files
WITH below AS (
    SELECT d.path AS folder, f.* RENAME (folder AS home)
    FROM stored_files d
    LEFT JOIN files f ON split_part(f.path, '/', 1) = split_part(d.path, '/', 1) AND starts_with(f.path, d.path || '/')
    WHERE d.is_dir
    UNION ALL
    SELECT '', f.* FROM (SELECT 1) LEFT JOIN files f ON true
)
SELECT folder, CAST(if(folder = '', 0, len(split(folder, '/'))) AS INTEGER) AS depth, count(path) AS n_files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS n_bytes, max(modified_at) AS newest,
       CAST(coalesce(sum(slices) FILTER (home = folder AND name LIKE '%.dcm'), 0) AS BIGINT) AS direct_slices
FROM below
GROUP BY folder
