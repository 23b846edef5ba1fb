-- uses: patient_series, reconcile_slices
SELECT series_id, seriesinstanceuid, download_status, validation,
       if(bool_or(verdict = 'failed'), 'failed', 'complete') AS verdict
FROM patient_series JOIN reconcile_slices USING (patient_id, seriesdescription)
WHERE verdict IS NOT NULL
GROUP BY ALL
