SELECT * EXCLUDE (cell, file_based) FROM conformed_records
