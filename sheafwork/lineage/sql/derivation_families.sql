WITH RECURSIVE ties AS MATERIALIZED (
    SELECT name AS one, origin AS other FROM origin_links WHERE origin_kind = 'data file'
    UNION
    SELECT origin, name FROM origin_links WHERE origin_kind = 'data file'
), families(data_file_id, family_id) USING KEY (data_file_id) AS (
    SELECT DISTINCT name, name FROM introduced_names WHERE kind = 'data file'
    UNION ALL
    SELECT other, offered
    FROM (SELECT other, min(family_id) AS offered FROM families JOIN ties ON one = data_file_id GROUP BY other)
    JOIN recurring.families known ON known.data_file_id = other
    WHERE offered < known.family_id
)
SELECT *, count(*) OVER (PARTITION BY family_id) AS family_size FROM families
