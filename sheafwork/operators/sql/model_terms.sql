-- The first model row of each label.
SELECT *, lower(replace(attribute_name, ' ', '')) AS label
FROM data_model
QUALIFY row_number() OVER (PARTITION BY label ORDER BY model_row) = 1
