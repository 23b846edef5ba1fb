-- uses: scan_series_records
SELECT * FROM (
    SELECT seriesinstanceuid,
           CASE WHEN download_status = 'in_progress' AND seriesinstanceuid NOT IN (
                    SELECT seriesinstanceuid FROM transfer_attempts
                    WHERE outcome = 'finished' OR started_at >= TIMESTAMP '2024-06-30 00:00:00'
                ) THEN 'stalled'
                WHEN download_status = 'complete' AND validation = 'failed' THEN 'failed'
                WHEN download_status = 'complete' AND r.numberofimages > s.numberofimages THEN 'grown' END AS reason,
           download_status AS old_status, validation AS old_validation, s.numberofimages,
           r.numberofimages AS reported_images
    FROM series s
    LEFT JOIN (SELECT DISTINCT ON (seriesinstanceuid) * FROM scan_series_records ORDER BY seq DESC) r
        USING (seriesinstanceuid))
WHERE reason IS NOT NULL
