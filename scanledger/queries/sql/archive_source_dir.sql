SELECT file_name, split_part(file_name, '__seriesCount', 1) AS source_dir FROM archive_files
