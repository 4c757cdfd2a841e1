-- Files that had no upload on that night lose their names here, so that they aren't taken for manifests.
SELECT * REPLACE (if(entity_id IN (SELECT manifest_id FROM early_uploads), entity_name, NULL) AS entity_name)
FROM file_catalog
