SELECT entity_id AS entityId, id AS Id, cell['Component'] AS Component, cell['Filename'] AS Filename,
       cell['File Format'] AS File_Format, cell['Data File ID'] AS Data_File_ID,
       cell['Parent Biospecimen ID'] AS Parent_Biospecimen_ID, cell['Parent Data File ID'] AS Parent_Data_File_ID,
       cell['Assay Type'] AS Assay_Type, cell['Channel Count'] AS Channel_Count, cell['Passed QC'] AS Passed_QC,
       cell['Comments'] AS Comments, cell['Genome Build'] AS Genome_Build, cell['Pixel Size (µm)'] AS Pixel_Size_m_,
       center AS Center, manifest_id AS Manifest_Id, manifest_version AS Manifest_Version, file_size AS File_Size,
       md5, cloud_storage_path AS Cloud_Storage_Path, data_release AS Data_Release, cds_release AS CDS_Release
FROM stored_records r
WHERE r.component = 'ImagingLevel2'
