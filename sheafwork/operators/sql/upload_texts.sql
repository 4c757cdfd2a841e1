-- The non-empty cells of readable uploads as submitted, and whether each is a null token.
SELECT manifest_id, version_number, row_idx, header_name, submitted AS cell_value,
       submitted IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                     '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS is_token
FROM upload_fields
JOIN upload_headers USING (manifest_id, version_number, field)
WHERE row_idx >= 0 AND submitted <> ''
