WITH entries AS (
    SELECT path, false AS is_dir, octet_length(content) AS length FROM inbox_files
    UNION
    SELECT array_to_string(segments[:unnest(range(1, len(segments)))], '/'), true, 0
    FROM (SELECT split(path, '/') AS segments FROM inbox_files)
)
SELECT path, regexp_replace(path, '/?[^/]*$', '') AS folder, regexp_extract(path, '[^/]*$') AS name, is_dir, length,
       NOT is_dir AND name LIKE '%.dcm' AS dcm_exact, NOT is_dir AND name ILIKE '%.dcm' AS dcm_any_case
FROM entries
