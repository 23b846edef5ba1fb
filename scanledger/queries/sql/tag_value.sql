-- uses: scan_series_records
SELECT seq, protocol_name, number_of_slices, slice_thickness, vol FROM scan_series_records
