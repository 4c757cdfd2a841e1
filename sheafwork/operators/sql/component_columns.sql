-- The published columns of every component.
SELECT DISTINCT component, attribute
FROM (SELECT component,
             unnest([attribute, 'Center', 'Manifest_Id', 'Manifest_Version']
                    || CASE WHEN regexp_matches(component, 'Level|Auxiliary|Other|ExSeq|Experiment')
                                THEN ['File_Size', 'md5', 'Cloud_Storage_Path', 'Data_Release', 'CDS_Release']
                            WHEN component = 'AccessoryManifest' THEN ['Data_Release']
                            ELSE [] END) AS attribute
      FROM component_attributes)
WHERE attribute <> 'Uuid'
