-- Each transfer attempt once, with its length in seconds.
SELECT DISTINCT *, date_diff('microsecond', started_at, ended_at) / 1e6 AS seconds FROM transfer_attempts
