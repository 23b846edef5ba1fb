-- uses: matches
SELECT seq, run_id, level, query_key, status, received_at, record_key FROM matches
