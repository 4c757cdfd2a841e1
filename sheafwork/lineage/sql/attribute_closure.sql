WITH RECURSIVE reached(component, attribute, trail) AS (
    SELECT component, attribute, [attribute] FROM resolve_attributes WHERE origin = 'base'
    UNION
    SELECT component, required, list_append(trail, required)
    FROM reached
    JOIN value_requirements ON label = lower(replace(attribute, ' ', ''))
    WHERE attribute NOT IN ('Data Type', 'Assay Type') AND NOT list_contains(trail, required)
)
SELECT component, attribute, min(len(trail)) - 1 AS depth, origin IS NOT NULL AS published
FROM reached
LEFT JOIN resolve_attributes USING (component, attribute)
GROUP BY ALL
