-- uses: require_keys
SELECT * FROM require_keys WHERE patient_id IN (SELECT patient_id FROM patients)
