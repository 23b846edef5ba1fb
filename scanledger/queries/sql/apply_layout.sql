-- uses: layout_plans
SELECT src, dest,
       CASE WHEN dest IS NULL THEN 'skip' WHEN src = min(src) OVER rivals THEN 'move' ELSE 'drop_source' END AS action,
       skip_reason, if(dest IS NULL, NULL, arg_min(md5, src) OVER rivals) AS dest_md5
FROM layout_plans
WHERE tree = 'inbox' AND layout = 'lenient'
WINDOW rivals AS (PARTITION BY dest)
