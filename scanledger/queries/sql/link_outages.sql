-- uses: attempts
WITH log AS (
    SELECT *, date_trunc('minute', started_at) AS minute, outcome IN ('refused', 'dropped') AS failed FROM attempts
), bad AS (
    SELECT minute FROM log GROUP BY minute HAVING 5 * count_if(failed) >= 4 * count(*)
), starts AS (
    SELECT minute AS outage_start FROM bad WHERE minute - INTERVAL 1 MINUTE NOT IN (SELECT minute FROM bad)
)
SELECT outage_start, max(minute) + INTERVAL 1 MINUTE AS outage_end, count(DISTINCT minute) AS minutes,
       count(*) AS failed_attempts, count(DISTINCT seriesinstanceuid) AS series_hit,
       count(DISTINCT worker) AS workers_hit
FROM log JOIN bad USING (minute) ASOF JOIN starts ON minute >= outage_start
WHERE failed
GROUP BY outage_start
HAVING failed_attempts >= 3
