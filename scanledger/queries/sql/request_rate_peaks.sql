-- uses: attempts
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS requests, max(recent) AS peak_per_minute,
       first(started_at ORDER BY recent DESC, started_at) AS peak_at, max(recent) > 700 AS over_limit
FROM (SELECT started_at,
             count(*) OVER (ORDER BY epoch_us(started_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS recent
      FROM attempts)
GROUP BY 1
