-- The whole matrix, one row per application and feature.
WITH places AS (
    SELECT source_file, sk_id_curr, target,
           unnest((SELECT list(entry) FROM {feature_catalog} AS entry), recursive := true)
    FROM {stacked_applications}
)
SELECT places.*, if(origin = 'application' AND places.kind = 'category', coalesce(value, 0), value) AS value
FROM places LEFT JOIN {feature_values} USING (sk_id_curr, feature)
