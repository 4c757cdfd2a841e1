-- Each distinct allowed value of each label, with its first position in the list.
SELECT label, item AS allowed_value, item_label, min(item_index) AS item_index
FROM model_items
WHERE list_name = 'valid_values'
GROUP BY ALL
