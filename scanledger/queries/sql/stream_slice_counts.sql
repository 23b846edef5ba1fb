-- uses: images
SELECT seriesinstanceuid, count(*) AS instances, CAST(sum(frames) AS BIGINT) AS slices, max(arrived_at) AS last_arrival,
       numberofimages AS expected,
       CASE WHEN numberofimages IS NULL THEN 'unknown' WHEN slices < numberofimages THEN 'short' ELSE 'reached' END
           AS state
FROM (SELECT seriesinstanceuid, sopinstanceuid, max(slices) AS frames, min(modified_at) AS arrived_at
      FROM images
      WHERE seriesinstanceuid <> '' AND sopinstanceuid <> ''
      GROUP BY ALL)
LEFT JOIN series USING (seriesinstanceuid)
GROUP BY seriesinstanceuid, numberofimages
