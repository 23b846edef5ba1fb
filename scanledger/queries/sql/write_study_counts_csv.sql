-- uses: study_id_counts
SELECT * FROM study_id_counts
