-- The published rows, with their attributes other than entityId to be read from the map `cell`.
SELECT * EXCLUDE (cell), first(cell) AS cell FROM joined_records GROUP BY ALL
