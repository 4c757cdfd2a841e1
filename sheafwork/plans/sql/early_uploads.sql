-- The uploads that existed on the night of 2024-01-01.
FROM manifest_files WHERE uploaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
