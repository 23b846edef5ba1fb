-- uses: series_after_upsert
SELECT seriesinstanceuid, action, date_created, date_modified FROM series_after_upsert
