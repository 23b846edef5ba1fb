-- uses: rank_study_counts
SELECT * FROM rank_study_counts
