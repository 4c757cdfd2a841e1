WITH reached AS (
    SELECT kind, name
    FROM record_origins JOIN conformed_records USING (manifest_id, row_idx)
    WHERE entity_id IN (SELECT entity_id FROM named_releases)
)
SELECT DISTINCT * EXCLUDE (cell, file_based, release_id)
FROM stored_records
WHERE CASE WHEN file_based OR component = 'AccessoryManifest' THEN entity_id IS NOT NULL AND data_release IS NOT NULL
           WHEN component = 'Biospecimen'
               THEN cell['Biospecimen ID'] IN (SELECT name FROM reached WHERE kind = 'specimen')
           ELSE cell['Participant ID'] IN (SELECT name FROM reached WHERE kind = 'participant') END
