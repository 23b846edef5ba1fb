-- uses: scan_series_records, matches
WITH marked AS (
    SELECT seriesinstanceuid, seriesdescription, numberofimages, seq, received_at,
           row_number() OVER w = 1
               OR seriesdescription IS DISTINCT FROM lag(seriesdescription) OVER w
               OR numberofimages IS DISTINCT FROM lag(numberofimages) OVER w AS starts
    FROM scan_series_records JOIN matches USING (seq)
    WHERE seriesinstanceuid <> ''
    WINDOW w AS (PARTITION BY seriesinstanceuid ORDER BY seq)
), versions AS (
    SELECT seriesinstanceuid, version, seriesdescription, numberofimages,
           min(seq) AS first_seq, arg_min(received_at, seq) AS valid_from, count(*) AS sightings
    FROM (SELECT *, CAST(count_if(starts) OVER (PARTITION BY seriesinstanceuid ORDER BY seq) AS INTEGER) AS version
          FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (sightings), lead(valid_from) OVER (PARTITION BY seriesinstanceuid ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, sightings
FROM versions
