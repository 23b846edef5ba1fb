-- uses: attempts
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, worker, count(*) AS attempts,
       count(*) FILTER (outcome = 'finished') AS finished,
       count(*) FILTER (outcome IN ('refused', 'dropped')) AS failed,
       CAST(coalesce(sum(images_received), 0) AS BIGINT) AS images
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTES, started_at) - to_minutes(unnest([0, 30])) AS window_start
      FROM attempts)
GROUP BY window_start, worker
