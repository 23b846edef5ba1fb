-- uses: received_tree
SELECT seriesinstanceuid, numberofimages AS expected, count(dest) AS files,
       CAST(coalesce(sum(coalesce(number_of_frames, 1)) FILTER (dest IS NOT NULL), 0) AS BIGINT) AS slices,
       CASE WHEN numberofimages IS NULL THEN NULL WHEN slices < numberofimages THEN 'failed' ELSE 'complete' END
           AS verdict
FROM series LEFT JOIN received_tree USING (seriesinstanceuid)
WHERE download_status IS DISTINCT FROM 'complete'
  AND seriesinstanceuid IN (SELECT seriesinstanceuid FROM transfer_attempts WHERE outcome = 'finished')
GROUP BY seriesinstanceuid, numberofimages
