-- Each link from a data file or specimen to a known data file, specimen or participant.
SELECT DISTINCT s.kind, s.name, t.kind AS origin_kind, t.name AS origin
FROM introduced_names s
JOIN listed_names USING (manifest_id, row_idx)
JOIN (SELECT DISTINCT kind, name FROM introduced_names) t ON t.name = listed
WHERE s.kind = 'data file' AND attribute = 'Parent Data File ID' AND t.kind = 'data file'
   OR s.kind = 'data file' AND attribute = 'Parent Biospecimen ID' AND t.kind = 'specimen'
   OR s.kind = 'specimen' AND attribute = 'Parent ID' AND t.kind IN ('specimen', 'participant')
