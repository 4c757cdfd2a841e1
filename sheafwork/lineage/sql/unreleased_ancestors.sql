WITH released AS (
    SELECT name FROM introduced_names JOIN named_releases USING (entity_id) WHERE kind = 'data file'
)
SELECT origin AS data_file_id, count(*) AS released_descendants, min(hops) AS nearest_hops
FROM origin_hops
WHERE origin_kind = 'data file' AND name IN (FROM released) AND origin NOT IN (FROM released)
GROUP BY origin
