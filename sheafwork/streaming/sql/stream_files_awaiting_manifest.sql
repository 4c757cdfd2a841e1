SELECT change_id, entity_id, parent_id, changed_at
FROM distinct_changes a
WHERE entity_type = 'file' AND change_type = 'create' AND NOT is_manifest
  AND NOT EXISTS (FROM distinct_changes m
                  WHERE m.entity_type = 'file' AND m.change_type IN ('create', 'update') AND m.is_manifest
                    AND m.parent_id = a.parent_id
                    AND epoch_us(m.changed_at) - epoch_us(a.changed_at) BETWEEN 0 AND 86400e6)
