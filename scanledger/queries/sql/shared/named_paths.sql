-- The folder and path that each of the three naming rules gives each stored image.
-- uses: images
WITH named AS (
    SELECT * EXCLUDE (folder), split(seriesinstanceuid, '.') AS parts,
           patient_id || '/' || replace(seriesdescription, ' ', '_') || '___' AS stem
    FROM images
), folders AS (
    SELECT *, 'download' AS layout, sopinstanceuid || '.dcm' AS new_name,
           if(seriesdescription = '', patient_id, patient_id || '/' || coalesce(seriesdescription, 'Unknown_Series'))
               AS folder
    FROM named
    UNION ALL
    SELECT *, 'tail', name, stem || if(len(parts) = 1, parts[1], parts[-2] || '.' || parts[-1]) FROM named
    UNION ALL
    SELECT *, 'strip', name,
           stem || CASE WHEN len(parts) = 1 THEN parts[1]
                        WHEN len(parts) <= 6 THEN ''
                        ELSE array_to_string(parts[7:], '.') END
    FROM named
)
SELECT *, folder || '/' || new_name AS dest,
       NOT list_bool_or([s IN ('', '.', '..') OR strlen(s) > 255 OR contains(s, chr(0)) FOR s IN split(dest, '/')])
           AS is_plain
FROM folders
