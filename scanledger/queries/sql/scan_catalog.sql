SELECT series_id, seriesinstanceuid, studyinstanceuid, studyid, download_status, validation FROM series
