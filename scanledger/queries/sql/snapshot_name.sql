SELECT date_created, count(*) AS n_series,
       strftime(date_created, 'dicom_inventory_%Y-%m-%d_%H-%M-%S.csv') AS snapshot_name
FROM series
GROUP BY date_created
