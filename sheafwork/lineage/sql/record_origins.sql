-- Everything that each file record comes from by its own parents, whether or not it has a name itself.
WITH parents AS (
    SELECT manifest_id, row_idx, if(attribute = 'Parent Data File ID', 'data file', 'specimen') AS kind, listed AS name
    FROM listed_names
    JOIN conformed_records USING (manifest_id, row_idx)
    WHERE file_based AND attribute IN ('Parent Data File ID', 'Parent Biospecimen ID')
)
FROM parents
UNION
SELECT manifest_id, row_idx, origin_kind, origin FROM parents JOIN origin_hops USING (kind, name)
