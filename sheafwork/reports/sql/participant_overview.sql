WITH clinical AS (
    SELECT *, cell['Participant ID'] AS participant_id,
           cell[CASE component WHEN 'Diagnosis' THEN 'Days to Diagnosis' WHEN 'ClinicVisit' THEN 'Days to Visit' END]
               AS day_text,
           if(regexp_full_match(day_text, '-?[0-9]{1,9}'), day_text, NULL)::BIGINT AS day_number
    FROM conformed_records
), leading_rows AS (
    SELECT *, count(*) OVER (PARTITION BY participant_id, component) AS row_count
    FROM clinical
    QUALIFY row_number() OVER (
        PARTITION BY participant_id, component
        ORDER BY if(component = 'ClinicVisit', -day_number, day_number) NULLS LAST, manifest_id, row_idx) = 1
)
SELECT participant_id, p.center, p.cell['Sex'] AS sex, p.cell['Vital Status'] AS vital_status,
       d.cell['Primary Diagnosis'] AS primary_diagnosis, d.cell['Organ Site'] AS organ_site,
       v.day_number AS last_visit_day, v.cell['Disease Status'] AS disease_status,
       coalesce(d.row_count, 0) AS diagnosis_rows, coalesce(v.row_count, 0) AS visit_rows
FROM (FROM leading_rows WHERE component = 'Participant' AND participant_id IS NOT NULL) p
LEFT JOIN (FROM leading_rows WHERE component = 'Diagnosis') d USING (participant_id)
LEFT JOIN (FROM leading_rows WHERE component = 'ClinicVisit') v USING (participant_id)
