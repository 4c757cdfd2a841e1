-- The fewest links from each data file or specimen to everything that it comes from.
WITH RECURSIVE walks(kind, name, origin_kind, origin, hops) USING KEY (kind, name, origin_kind, origin) AS (
    SELECT *, 1::BIGINT FROM origin_links
    UNION ALL
    SELECT DISTINCT w.kind, w.name, l.origin_kind, l.origin, w.hops + 1
    FROM walks w
    JOIN origin_links l ON l.kind = w.origin_kind AND l.name = w.origin
    ANTI JOIN recurring.walks k
           ON k.kind = w.kind AND k.name = w.name AND k.origin_kind = l.origin_kind AND k.origin = l.origin
)
FROM walks
