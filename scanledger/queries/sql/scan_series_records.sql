-- uses: matches
WITH well_formed AS (
    SELECT *,
           map_from_entries([t FOR t IN map_entries(tags) IF regexp_full_match(t.value, ' *[+-]?\d+ *')]) AS integers,
           map_from_entries([t FOR t IN map_entries(tags)
                             IF regexp_full_match(t.value, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')]) AS doubles
    FROM matches
    WHERE level = 'SERIES'
)
SELECT seq, query_key AS studyinstanceuid, record_key AS seriesinstanceuid, record_datetime AS series_datetime,
       try_cast(integers['SeriesNumber'] AS INTEGER) AS seriesnumber,
       tags['Modality'] AS modality,
       tags['InstitutionName'] AS institutionname,
       tags['InstitutionalDepartmentName'] AS institutionaldepartmentname,
       tags['SeriesDescription'] AS seriesdescription,
       tags['BodyPartExamined'] AS bodypartexamined,
       try_cast(integers['NumberOfSeriesRelatedInstances'] AS INTEGER) AS numberofimages,
       tags['00400310'] AS comments_on_radiation_dose,
       tags['00181210'] AS convolution_kernel,
       tags['00181030'] AS protocol_name,
       try_cast(doubles['00180050'] AS DOUBLE) AS slice_thickness,
       try_cast(integers['00540081'] AS INTEGER) AS number_of_slices,
       try_cast(doubles['00180088'] AS DOUBLE) AS spacing_between_slices,
       try_cast(doubles['00180060'] AS DOUBLE) AS kvp,
       tags['00187005'] AS detector_configuration,
       tags['10927005'] AS aice,
       tags['100B7005'] AS aidr_3d_estd,
       tags['00104000'] AS patient_comments,
       tags['00180022'] AS scan_options,
       CASE WHEN regexp_full_match(tags['10117005'], '([0-9a-fA-F]{2})+') THEN unhex(tags['10117005']) END AS vol,
       concat_ws(',',
           CASE WHEN kvp IS NULL AND tags['00180060'] <> '' THEN 'kvp' END,
           CASE WHEN number_of_slices IS NULL AND tags['00540081'] <> '' THEN 'number_of_slices' END,
           CASE WHEN numberofimages IS NULL AND tags['NumberOfSeriesRelatedInstances'] <> '' THEN 'numberofimages' END,
           CASE WHEN series_datetime IS NULL AND (tags['SeriesDate'] <> '' OR tags['SeriesTime'] <> '')
                THEN 'series_datetime' END,
           CASE WHEN seriesnumber IS NULL AND tags['SeriesNumber'] <> '' THEN 'seriesnumber' END,
           CASE WHEN slice_thickness IS NULL AND tags['00180050'] <> '' THEN 'slice_thickness' END,
           CASE WHEN spacing_between_slices IS NULL AND tags['00180088'] <> '' THEN 'spacing_between_slices' END,
           CASE WHEN vol IS NULL AND tags['10117005'] <> '' THEN 'vol' END) AS bad_columns
FROM well_formed
