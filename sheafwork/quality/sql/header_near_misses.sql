WITH compared AS (
    SELECT h.*, attribute, lower(regexp_replace(header_name, '[^A-Za-z0-9]', '', 'g')) AS bare,
           levenshtein(bare, lower(regexp_replace(attribute, '[^A-Za-z0-9]', '', 'g'))) AS edit_distance
    FROM accepted_headers h
    JOIN component_attributes USING (component)
    WHERE dropped AND NOT EXISTS (FROM accepted_headers o
                                  WHERE o.manifest_id = h.manifest_id AND o.header_name = attribute)
)
SELECT manifest_id, header_name, component, attribute, edit_distance, filled_cells AS lost_cells
FROM compared
WHERE length(bare) >= 4 AND edit_distance <= 2
QUALIFY row_number() OVER (PARTITION BY manifest_id, header_name ORDER BY edit_distance, attribute) = 1
