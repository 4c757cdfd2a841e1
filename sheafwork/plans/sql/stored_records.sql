-- The published rows of the tables that aren't refused for colliding column names.
SELECT * FROM published_records
WHERE component IN (SELECT component FROM data_dictionary
                    GROUP BY component HAVING count(*) = count(DISTINCT lower(column_name)))
