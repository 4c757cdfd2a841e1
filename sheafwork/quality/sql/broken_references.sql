SELECT manifest_id, row_idx, attribute, listed AS missing_id, component, center
FROM listed_names
LEFT JOIN (SELECT name AS listed, list(DISTINCT kind) AS kinds FROM introduced_names GROUP BY ALL) USING (listed)
WHERE CASE attribute WHEN 'Parent Data File ID' THEN list_contains(kinds, 'data file')
                     WHEN 'Parent Biospecimen ID' THEN list_contains(kinds, 'specimen')
                     WHEN 'Parent ID' THEN list_has_any(kinds, ['specimen', 'participant'])
                     ELSE component = 'Participant' OR list_contains(kinds, 'participant') END IS NOT TRUE
