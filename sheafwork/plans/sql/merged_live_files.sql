-- The live files of the catalog after its change feed.
WITH file_catalog AS (FROM catalog_upsert) FROM ({live_files})
