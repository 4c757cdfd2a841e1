SELECT component, file_based, component = 'AccessoryManifest' AS accessory, count(*) AS manifest_count,
       sum(record_count)::BIGINT AS record_count,
       component NOT IN (SELECT component FROM stored_records) AS refused
FROM accepted_manifests
GROUP BY component, file_based
