WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY manifest_id) AS size
    FROM (SELECT DISTINCT manifest_id, entity_id FROM conformed_records WHERE file_based AND entity_id IS NOT NULL)
)
SELECT a.manifest_id AS manifest_a, b.manifest_id AS manifest_b, count(*) AS shared_count,
       a.size + b.size - count(*) AS union_count, shared_count / union_count AS similarity
FROM members a
JOIN members b ON a.entity_id = b.entity_id AND a.manifest_id < b.manifest_id
GROUP BY a.manifest_id, b.manifest_id, a.size, b.size
HAVING 2 * shared_count >= union_count
