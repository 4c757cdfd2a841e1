SELECT component, attribute, allowed_value, required AS required_attribute
FROM resolve_attributes
JOIN value_requirements ON label = lower(replace(attribute, ' ', ''))
WHERE origin = 'base' AND attribute NOT IN ('Data Type', 'Assay Type')
