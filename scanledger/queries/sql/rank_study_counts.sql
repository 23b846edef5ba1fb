-- uses: study_id_counts
SELECT *, row_number() OVER (ORDER BY "Count" DESC, "StudyID") AS position FROM study_id_counts
