SELECT entity_id AS entityId, id AS Id, cell['Component'] AS Component, cell['Biospecimen ID'] AS Biospecimen_ID,
       cell['Parent ID'] AS Parent_ID, cell['Specimen Type'] AS Specimen_Type,
       cell['Storage Method'] AS Storage_Method, cell['Tumor Cells (%)'] AS Tumor_Cells_,
       cell['Comments'] AS Comments, cell['Temperature (°C)'] AS Temperature_C_, cell['Fixative'] AS Fixative,
       center AS Center, manifest_id AS Manifest_Id, manifest_version AS Manifest_Version
FROM stored_records r
WHERE r.component = 'Biospecimen'
