SELECT parent_id, manifest_id, project_id, modified_on,
       max(manifest_id) OVER (PARTITION BY parent_id) AS max_id_manifest, manifest_id <> max_id_manifest AS differs
FROM manifest_candidates
QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY modified_on DESC NULLS LAST, manifest_id DESC) = 1
