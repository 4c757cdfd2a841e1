SELECT entity_id AS entityId, id AS Id, cell['Component'] AS Component, cell['Dataset Name'] AS Dataset_Name,
       cell['Accessory Entity ID'] AS Accessory_Entity_ID, cell['Data Type'] AS Data_Type,
       cell['Comments'] AS Comments, center AS Center, manifest_id AS Manifest_Id,
       manifest_version AS Manifest_Version, data_release AS Data_Release
FROM stored_records r
WHERE r.component = 'AccessoryManifest'
