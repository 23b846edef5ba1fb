-- uses: set_validation_status
SELECT * FROM set_validation_status
