-- uses: inventory
SELECT *, row_number() OVER (ORDER BY patient_id, "Studies__studyinstanceuid" NULLS FIRST,
                                      "Series__series_id" NULLS FIRST) AS position
FROM inventory
QUALIFY position <= 1048575
