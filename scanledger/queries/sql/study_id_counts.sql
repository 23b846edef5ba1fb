-- uses: stage_studies_csv
SELECT "StudyID", count(*) AS "Count" FROM stage_studies_csv GROUP BY 1
