SELECT component, header_name, count(*) AS manifest_count, count(DISTINCT center) AS center_count,
       sum(filled_cells)::BIGINT AS lost_cells
FROM accepted_headers
WHERE dropped
GROUP BY ALL
