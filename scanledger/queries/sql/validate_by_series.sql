-- uses: awaiting_validation, images
WITH instances AS (
    SELECT seriesinstanceuid, max(slices) AS frames FROM images WHERE sopinstanceuid <> ''
    GROUP BY seriesinstanceuid, sopinstanceuid
    UNION ALL
    SELECT seriesinstanceuid, slices FROM images WHERE coalesce(sopinstanceuid, '') = ''
)
SELECT seriesinstanceuid, numberofimages AS expected, count(frames) AS instances,
       CAST(coalesce(sum(frames), 0) AS BIGINT) AS stored,
       CASE WHEN numberofimages IS NULL THEN NULL WHEN stored < numberofimages THEN 'failed' ELSE 'complete' END
           AS validation
FROM awaiting_validation LEFT JOIN instances USING (seriesinstanceuid)
GROUP BY seriesinstanceuid, numberofimages
