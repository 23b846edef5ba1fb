-- uses: patient_series, awaiting_validation
SELECT patient_id, seriesdescription, CAST(sum(numberofimages) AS BIGINT) AS expected
FROM patient_series SEMI JOIN awaiting_validation USING (series_id)
GROUP BY ALL
