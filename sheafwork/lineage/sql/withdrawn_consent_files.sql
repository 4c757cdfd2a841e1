WITH holders AS (
    SELECT participant_id, data_file_id, entity_id
    FROM file_provenance JOIN introduced_names ON kind = 'data file' AND name = data_file_id
    UNION
    SELECT name, NULL, entity_id
    FROM record_origins JOIN conformed_records USING (manifest_id, row_idx)
    WHERE kind = 'participant' AND cell['Data File ID'] IS NULL
)
SELECT *, entity_id IN (SELECT entity_id FROM named_releases) AS released
FROM holders
WHERE entity_id IS NOT NULL AND participant_id IN (
    SELECT name FROM introduced_names
    WHERE kind = 'participant' AND lower(replace(cell['Consent Group'], ' ', '')) = 'withdrawn')
