-- Each distinct name in each record's lists of parents and participants.
SELECT DISTINCT manifest_id, row_idx, component, center, attribute, trim(item, ' ') AS listed
FROM (SELECT *, unnest(string_split(cell_value, ',')) AS item
      FROM conformed_cells
      WHERE attribute IN ('Parent Data File ID', 'Parent Biospecimen ID', 'Parent ID', 'Participant ID'))
WHERE listed <> ''
