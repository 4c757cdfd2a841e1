-- The non-null cells of readable uploads.
SELECT * EXCLUDE (is_token) FROM upload_texts WHERE NOT is_token
