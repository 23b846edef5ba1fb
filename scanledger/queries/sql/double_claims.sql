-- uses: attempts
WITH connected AS (FROM attempts WHERE outcome IN ('dropped', 'finished') AND seconds > 0)
SELECT a.seq AS first_seq, b.seq AS second_seq, seriesinstanceuid, a.worker AS first_worker, b.worker AS second_worker,
       date_diff('microsecond', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at)) / 1e6
           AS overlap_seconds,
       a.outcome = 'finished' AND b.outcome = 'finished' AS both_finished
FROM connected a JOIN connected b USING (seriesinstanceuid)
WHERE a.seq < b.seq AND a.worker <> b.worker AND a.started_at < b.ended_at AND b.started_at < a.ended_at
