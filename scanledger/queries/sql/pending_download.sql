SELECT * FROM series WHERE coalesce(download_status, '') = ''
