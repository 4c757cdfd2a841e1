-- The attributes that each allowed value of a label calls for.
SELECT DISTINCT v.label, v.allowed_value, d.item AS required
FROM allowed_values v
JOIN model_items d ON d.label = v.item_label AND d.list_name = 'depends_on'
