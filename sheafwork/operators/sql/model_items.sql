-- Every item of both lists of every term.
WITH lists AS (
    SELECT label, attribute_name, list_name,
           [trim(item, ' ') FOR item IN string_split(listed, ',') IF trim(item, ' ') <> ''] AS items
    FROM (SELECT *, 'depends_on' AS list_name, depends_on AS listed FROM model_terms
          UNION ALL
          SELECT *, 'valid_values', valid_values FROM model_terms)
)
SELECT *, lower(replace(item, ' ', '')) AS item_label
FROM (SELECT label, attribute_name, list_name, generate_subscripts(items, 1) - 1 AS item_index,
             unnest(items) AS item
      FROM lists)
