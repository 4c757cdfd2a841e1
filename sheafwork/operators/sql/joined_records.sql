-- Every accepted record once per matching release row, with its file facts.
WITH keyed AS (
    SELECT *, component = 'AccessoryManifest' AS accessory,
           if(accessory, cell['Accessory Entity ID'], entity_id) AS release_id
    FROM conformed_records
)
SELECT component, k.center, manifest_id, manifest_version,
       if(accessory, r.entity_id, k.entity_id) AS entity_id, id, cells,
       f.file_size, f.file_md5 AS md5, f.cloud_storage_path,
       r.data_release, if(file_based, r.cds_release, NULL) AS cds_release, cell, file_based, release_id
FROM keyed k
LEFT JOIN live_files f ON f.entity_id = if(file_based, k.entity_id, NULL)
LEFT JOIN (SELECT *, true AS takes_releases FROM released_entities) r
       ON r.entity_id IS NOT DISTINCT FROM release_id AND takes_releases = (file_based OR accessory)
