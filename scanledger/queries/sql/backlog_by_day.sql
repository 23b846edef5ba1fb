WITH spans AS (
    SELECT coalesce(numberofimages, 0) AS images, CAST(date_created AS DATE) AS added_on,
           (SELECT min(greatest(CAST(ts AS DATE), CAST(date_created AS DATE))) FROM status_events e
            WHERE e.seriesinstanceuid = s.seriesinstanceuid AND status = 'complete') AS completed_on
    FROM series s
), days AS (
    SELECT CAST(unnest(generate_series(min(added_on), max(greatest(added_on, completed_on)), INTERVAL 1 DAY)) AS DATE)
           AS day
    FROM spans
)
SELECT day, count(*) FILTER (added_on = day) AS added, count(*) FILTER (completed_on = day) AS completed,
       count(*) FILTER (completed_on IS NULL OR completed_on > day) AS backlog,
       CAST(coalesce(sum(images) FILTER (completed_on IS NULL OR completed_on > day), 0) AS BIGINT) AS backlog_images
FROM days JOIN spans ON added_on <= day
GROUP BY day
