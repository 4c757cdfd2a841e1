SELECT i.attribute_name, list_name, item_index, item, t.attribute_name AS target_name
FROM model_items i
LEFT JOIN model_terms t ON t.label = i.item_label
