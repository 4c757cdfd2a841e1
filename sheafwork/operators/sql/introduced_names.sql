-- The participants, specimens and data files, once per record that introduces one.
SELECT * FROM (
    SELECT *, CASE WHEN file_based THEN 'data file'
                   WHEN component = 'Biospecimen' THEN 'specimen'
                   WHEN component = 'Participant' THEN 'participant' END AS kind,
           cell[CASE kind WHEN 'data file' THEN 'Data File ID'
                          WHEN 'specimen' THEN 'Biospecimen ID'
                          WHEN 'participant' THEN 'Participant ID' END] AS name
    FROM conformed_records)
WHERE name IS NOT NULL
