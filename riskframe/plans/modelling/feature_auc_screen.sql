-- Each feature's AUC, from the sum of the positives' mid-ranks.
WITH cells AS (
    SELECT feature, target, CASE WHEN isfinite(value) THEN value::FLOAT END AS x
    FROM {matrix_cells} WHERE target IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x NULLS LAST)
              + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mid_rank
    FROM cells
)
SELECT feature, count(x) FILTER (target = 1) AS positives, count(x) FILTER (target = 0) AS negatives,
       (sum(mid_rank) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY feature
