-- uses: download_progress
SELECT patient_id, total_series FROM download_progress WHERE series_downloaded = total_series
