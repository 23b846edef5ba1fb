-- uses: attempts
SELECT worker, CAST(hour(if(seconds >= 0, ended_at, started_at)) AS INTEGER) AS hour_of_day, count(*) AS attempts,
       count(*) FILTER (outcome = 'refused') AS refused,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'finished') AS finished,
       (refused + dropped) / count(*) AS failure_rate,
       sum(coalesce(images_received, 0)) FILTER (seconds >= 0 AND outcome = 'finished')
           / nullif(round(sum(seconds) FILTER (seconds >= 0 AND outcome = 'finished'), 6), 0) AS images_per_second
FROM attempts
GROUP BY 1, 2
