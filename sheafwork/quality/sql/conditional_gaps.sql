SELECT manifest_id, row_idx, attribute, required AS missing_attribute, cell_value, center
FROM conformed_cells c
JOIN component_attributes USING (component, attribute)
JOIN value_requirements ON label = lower(replace(attribute, ' ', '')) AND allowed_value = cell_value
WHERE origin = 'base' AND attribute NOT IN ('Data Type', 'Assay Type')
  AND NOT EXISTS (FROM conformed_cells o
                  WHERE o.manifest_id = c.manifest_id AND o.row_idx = c.row_idx AND o.attribute = required)
