SELECT manifest_id, row_idx, component, cell_value AS stated_component,
       CASE WHEN cell_value IS NULL THEN 'blank'
            WHEN lower(replace(cell_value, ' ', '')) = lower(replace(component, ' ', '')) THEN 'spelling'
            ELSE 'different' END AS kind
FROM conformed_records
LEFT JOIN (FROM read_manifests WHERE header_name = 'Component') USING (manifest_id, row_idx)
WHERE cell_value IS DISTINCT FROM component
