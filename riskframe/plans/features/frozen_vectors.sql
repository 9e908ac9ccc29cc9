-- The vectors of all applications under the indicators and flag codes that training rows have.
WITH cells AS (
    SELECT *, max(value) FILTER (source_file = 'train') OVER (PARTITION BY feature) AS training_max
    FROM {matrix_cells}
)
SELECT source_file, sk_id_curr, target,
       list(CASE WHEN feature IN ('flag_own_car', 'flag_own_realty') AND value > training_max THEN -1
                 WHEN isfinite(value) THEN value END ORDER BY feature) AS features
FROM cells WHERE NOT (origin = 'application' AND kind = 'category' AND training_max = 0) GROUP BY ALL
