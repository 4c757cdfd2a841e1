SELECT d.cell['Primary Diagnosis'] AS primary_diagnosis, d.cell['Organ Site'] AS organ_site, f.component,
       count(DISTINCT participant_id) AS participant_count, count(DISTINCT data_file_id) AS file_count
FROM file_provenance
JOIN conformed_records d ON d.component = 'Diagnosis' AND d.cell['Participant ID'] = participant_id
JOIN introduced_names f ON f.kind = 'data file' AND f.name = data_file_id
GROUP BY ALL
