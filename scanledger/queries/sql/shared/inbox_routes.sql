-- Where each inbox file goes in the download tree, or why it goes nowhere.
-- uses: inbox_headers
SELECT *,
       concat_ws('/', patient_id, nullif(coalesce(seriesdescription, 'Unknown_Series'), ''), sopinstanceuid || '.dcm')
           AS wanted,
       CASE WHEN error IS NOT NULL THEN 'unreadable'
            WHEN (patient_id <> '' AND seriesinstanceuid <> '' AND sopinstanceuid <> '') IS NOT TRUE THEN 'missing_tag'
            WHEN list_bool_or([s IN ('', '.', '..') OR strlen(s) > 255 OR contains(s, chr(0))
                               FOR s IN split(wanted, '/')]) THEN 'unsafe_path' END AS reason,
       if(reason IS NULL, wanted, NULL) AS dest
FROM inbox_headers
