-- uses: matches
SELECT seq, tags['SeriesDate'] AS date, tags['SeriesTime'] AS time, record_datetime AS series_datetime
FROM matches
WHERE level = 'SERIES'
