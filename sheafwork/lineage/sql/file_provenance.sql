SELECT DISTINCT name AS data_file_id, origin AS participant_id, hops
FROM introduced_names
LEFT JOIN (FROM origin_hops WHERE origin_kind = 'participant') USING (kind, name)
WHERE kind = 'data file'
