SELECT component, attribute, regexp_replace(attribute, '[^A-Za-z0-9]+', '_', 'g') AS column_name,
       if(attribute IN ('File_Size', 'Manifest_Version'), 'integer', 'string') AS data_type,
       left(coalesce(m.description, e.description, 'Description unavailable.'), 1024) AS description,
       CASE WHEN m.description IS NOT NULL THEN 'model'
            WHEN e.description IS NOT NULL THEN 'settings' ELSE 'default' END AS description_source
FROM component_columns
LEFT JOIN (FROM data_model QUALIFY row_number() OVER (PARTITION BY attribute_name ORDER BY model_row) = 1) m
       ON m.attribute_name = attribute
LEFT JOIN extra_descriptions e ON e.attribute_name = attribute
WHERE component IN (SELECT component FROM accepted_manifests)
