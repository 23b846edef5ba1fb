-- The files of the download tree, with their folder, name and slices.
SELECT *, regexp_replace(path, '/?[^/]*$', '') AS folder, regexp_extract(path, '[^/]*$') AS name,
       if(error IS NULL, coalesce(number_of_frames, 1), 0) AS slices
FROM stored_files
WHERE NOT is_dir
