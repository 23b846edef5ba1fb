-- uses: images
SELECT sopinstanceuid, count(*) AS copies, count(DISTINCT folder) AS folders, count(DISTINCT bytes) AS versions,
       keep_path,
       CAST(coalesce(sum(length) FILTER (bytes = kept_bytes AND path <> keep_path), 0) AS BIGINT) AS reclaimable_bytes
FROM (SELECT *, coalesce(content, '') AS bytes, first(path) OVER copies AS keep_path,
             first(bytes) OVER copies AS kept_bytes
      FROM images
      WHERE sopinstanceuid <> ''
      WINDOW copies AS (PARTITION BY sopinstanceuid ORDER BY modified_at DESC, path))
GROUP BY sopinstanceuid, keep_path
HAVING copies >= 2
