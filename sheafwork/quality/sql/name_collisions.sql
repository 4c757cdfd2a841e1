WITH names AS (
    SELECT DISTINCT 'table' AS kind, '' AS scope_name, component AS original_name FROM accepted_manifests
    UNION ALL
    SELECT 'column', component, attribute FROM component_columns
    WHERE component IN (SELECT replace(attribute_name, ' ', '') FROM model_terms)
)
SELECT *, lower(regexp_replace(original_name, '[^A-Za-z0-9]+', '_', 'g')) AS stored_name,
       count(*) OVER (PARTITION BY kind, scope_name, stored_name) AS name_count
FROM names
QUALIFY name_count > 1
