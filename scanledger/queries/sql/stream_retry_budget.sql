-- uses: attempts
SELECT seriesinstanceuid, count(*) FILTER (outcome = 'dropped') AS dropped,
       CAST(greatest(20 - dropped, 0) AS INTEGER) AS retries_left,
       (list(started_at ORDER BY seq) FILTER (outcome = 'dropped'))[20] AS exhausted_at,
       CASE WHEN bool_or(outcome = 'finished') THEN 'recovered' WHEN dropped >= 20 THEN 'exhausted' ELSE 'retrying' END
           AS state
FROM attempts
GROUP BY seriesinstanceuid
HAVING dropped > 0
