SELECT * FROM component_attributes WHERE component IN (SELECT component FROM accepted_manifests)
