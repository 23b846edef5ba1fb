-- The responses that carry a record, once each, with the record's key and time.
SELECT * EXCLUDE (day, clock),
       CASE WHEN regexp_full_match(day, '\d{8}') AND regexp_full_match(clock, '\d\d|\d{4}|\d{6}(\.\d{1,6})?')
            THEN try_strptime(day || ' ' || clock, ['%Y%m%d %H', '%Y%m%d %H%M', '%Y%m%d %H%M%S', '%Y%m%d %H%M%S.%f'])
       END AS record_datetime
FROM (SELECT DISTINCT ON (seq) *,
             CASE level WHEN 'PATIENT' THEN tags['PatientID']
                        WHEN 'STUDY' THEN tags['StudyInstanceUID']
                        WHEN 'SERIES' THEN tags['SeriesInstanceUID'] END AS record_key,
             tags[if(level = 'STUDY', 'StudyDate', 'SeriesDate')] AS day,
             coalesce(nullif(tags[if(level = 'STUDY', 'StudyTime', 'SeriesTime')], ''), '00') AS clock
      FROM responses
      WHERE status IN (65280, 65281))
