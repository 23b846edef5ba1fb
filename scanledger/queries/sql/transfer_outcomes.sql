-- uses: attempts
SELECT seriesinstanceuid,
       CASE WHEN finished > 0 THEN 'complete' WHEN dropped > 0 THEN 'in_progress' ELSE 'pending' END AS status,
       refused, dropped, finished, finished = 0 AND dropped >= 20 AS exhausted, had_failures, last_started_at
FROM (SELECT seriesinstanceuid,
             count(*) FILTER (outcome = 'refused') AS refused,
             count(*) FILTER (outcome = 'dropped') AS dropped,
             count(*) FILTER (outcome = 'finished') AS finished,
             bool_or(coalesce(failed_responses, 0) > 0) AS had_failures,
             max(started_at) AS last_started_at
      FROM attempts
      GROUP BY 1)
