SELECT v.*,
       if(status = 'ok',
          (SELECT count(*) FROM upload_headers h
           WHERE h.manifest_id = v.manifest_id AND h.version_number = v.version_number
             AND header_name NOT IN (SELECT attribute FROM component_attributes a WHERE a.component = v.component)),
          NULL) AS unknown_headers
FROM upload_verdicts v
