-- uses: received_tree
SELECT dest, path AS src, seriesinstanceuid, length AS n_bytes, md5 AS dest_md5 FROM received_tree
