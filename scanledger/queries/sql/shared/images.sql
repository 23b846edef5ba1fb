-- The readable image files of the download tree.
-- uses: files
SELECT * FROM files WHERE name ILIKE '%.dcm' AND error IS NULL
