-- uses: upsert_studies
SELECT * EXCLUDE (seq) FROM upsert_studies
