-- uses: inbox_routes, received_tree
SELECT r.path AS src, dest,
       CASE WHEN dest IS NULL THEN 'rejected'
            WHEN r.path <> w.path THEN 'superseded'
            WHEN dest IN (SELECT path FROM stored_files) THEN 'replaced'
            ELSE 'stored' END AS action,
       r.reason, w.md5 AS dest_md5
FROM inbox_routes r LEFT JOIN received_tree w USING (dest)
