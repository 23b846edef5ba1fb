-- The event that decides each series' status.
SELECT DISTINCT ON (seriesinstanceuid) * FROM status_events ORDER BY ts DESC, seq DESC
