-- The attributes of every component that an upload or a term of the model spells.
WITH spellings AS (
    SELECT component FROM upload_verdicts WHERE status = 'ok'
    UNION
    SELECT replace(attribute_name, ' ', '') FROM model_terms WHERE depends_on IS NOT NULL
), base AS (
    SELECT component, unnest(['entityId', 'Uuid', 'Id']) AS attribute FROM spellings
    UNION
    SELECT component, item FROM spellings JOIN model_items ON label = lower(component) AND list_name = 'depends_on'
), given AS (
    SELECT component, attribute, 'base' AS origin FROM base
    UNION ALL
    SELECT component, required, 'conditional'
    FROM base
    JOIN value_requirements ON label = lower(replace(attribute, ' ', ''))
    WHERE attribute NOT IN ('Data Type', 'Assay Type')
    UNION ALL
    SELECT component, 'Parent Biospecimen ID', 'extra' FROM spellings
    WHERE component IN ('BulkRNA-seqLevel2', 'BulkWESLevel2')
    UNION ALL
    SELECT component, 'Parent Data File ID', 'extra' FROM spellings WHERE component = 'ImagingLevel2'
)
SELECT component, attribute, min(origin) AS origin FROM given GROUP BY ALL
