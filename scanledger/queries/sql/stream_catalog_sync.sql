-- uses: synced_records
SELECT level, record_key, parent_key, label, record_datetime, numberofimages, seq AS last_seq FROM synced_records
