-- uses: upsert_patients
SELECT * EXCLUDE (seq) FROM upsert_patients
