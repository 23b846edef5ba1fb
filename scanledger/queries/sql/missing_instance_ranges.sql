-- uses: images
WITH expected AS (
    SELECT seriesinstanceuid, CAST(unnest(generate_series(1, numberofimages)) AS INTEGER) AS instance_number
    FROM series
    ANTI JOIN (FROM images WHERE instance_number IS NULL OR number_of_frames > 1) USING (seriesinstanceuid)
    WHERE download_status = 'complete'
), missing AS (
    SELECT *, instance_number - row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY instance_number) AS run
    FROM expected ANTI JOIN images USING (seriesinstanceuid, instance_number)
)
SELECT seriesinstanceuid, min(instance_number) AS first_missing, max(instance_number) AS last_missing,
       CAST(count(*) AS INTEGER) AS n_missing
FROM missing
GROUP BY seriesinstanceuid, run
