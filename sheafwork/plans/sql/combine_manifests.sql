SELECT DISTINCT * EXCLUDE (cell, file_based, release_id) FROM joined_records
