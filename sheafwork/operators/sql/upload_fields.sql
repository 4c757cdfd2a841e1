-- Every field of every upload, unquoted. The header has row_idx -1.
WITH tokens AS (
    SELECT manifest_id, version_number, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                       '"(?:[^"]|"")*"|[^,"\r\n]+|\r\n|[,"\r\n]') AS found
          FROM distinct_uploads)
), lines AS (
    SELECT *, token IN (chr(10), chr(13) || chr(10)) AS ends_line,
           sum(ends_line::INT) OVER (PARTITION BY manifest_id, version_number ORDER BY n) AS line
    FROM tokens
), placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY manifest_id, version_number ORDER BY line) - 2 AS row_idx,
           sum((token = ',')::INT) OVER (PARTITION BY manifest_id, version_number, line ORDER BY n) AS field
    FROM lines
    WHERE NOT ends_line
)
SELECT manifest_id, version_number, row_idx, field,
       string_agg(CASE WHEN token = ',' THEN ''
                       WHEN token LIKE '"%' THEN replace(token[2:-2], '""', '"')
                       ELSE token END, '' ORDER BY n) AS submitted
FROM placed
GROUP BY ALL
