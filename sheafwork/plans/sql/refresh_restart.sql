SELECT component, center, count(*) AS row_count, count(DISTINCT manifest_id) AS manifest_count,
       sum(manifest_version)::BIGINT AS version_sum
FROM (FROM measured_records
      UNION ALL
      FROM past_night_records ANTI JOIN measured_records USING (component))
GROUP BY ALL
