SELECT * FROM series WHERE download_status = 'complete' AND coalesce(validation, '') = ''
