-- What each layout does with each image of the inbox and of the download tree.
-- uses: inbox_headers, files
WITH sources AS (
    SELECT 'inbox' AS tree, * FROM inbox_headers
    UNION ALL BY NAME
    SELECT 'stored' AS tree, *, md5(coalesce(content, '')) AS md5 FROM files
), tagged AS (
    SELECT 'lenient' AS layout, * REPLACE (coalesce(patient_id, 'Unknown') AS patient_id,
                                           coalesce(seriesdescription, 'No Description') AS seriesdescription),
           regexp_extract(seriesinstanceuid, '([^.]*\.)?[^.]*$') AS ending
    FROM sources WHERE path ILIKE '%.dcm'
    UNION ALL
    SELECT 'strict', *,
           if(contains(seriesinstanceuid, '.'), regexp_extract(seriesinstanceuid, '(?s)^(?:[^.]*\.){6}(.*)', 1),
              seriesinstanceuid)
    FROM sources WHERE path LIKE '%.dcm'
), routed AS (
    SELECT *,
           patient_id || '/' || replace(seriesdescription, ' ', '_') || '___' || ending || '/' || split(path, '/')[-1]
               AS wanted,
           CASE WHEN error IS NOT NULL THEN 'unreadable'
                WHEN (patient_id <> '' AND seriesdescription <> '' AND seriesinstanceuid <> '') IS NOT TRUE
                    THEN 'missing_tag'
                WHEN list_bool_or([s IN ('', '.', '..') OR strlen(s) > 255 OR contains(s, chr(0))
                                   FOR s IN split(wanted, '/')]) THEN 'unsafe_path' END AS skip_reason,
           if(skip_reason IS NULL, wanted, NULL) AS dest
    FROM tagged
)
SELECT tree, layout, r.path AS src, patient_id, seriesdescription, seriesinstanceuid, dest, skip_reason, md5,
       CASE WHEN dest IS NULL THEN 'skip'
            WHEN o.path IS NULL AND r.path = min(r.path) OVER rivals THEN 'move'
            ELSE if(layout = 'strict', 'overwrite', 'drop_source') END AS action,
       CASE WHEN dest IS NULL THEN NULL
            WHEN layout = 'strict' THEN arg_max(md5, r.path) OVER rivals
            ELSE coalesce(md5(o.content), arg_min(md5, r.path) OVER rivals) END AS dest_md5
FROM routed r LEFT JOIN organized_files o ON o.path = r.dest
WINDOW rivals AS (PARTITION BY tree, layout, dest)
