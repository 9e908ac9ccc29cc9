-- Each feature's median, the moments of its filled labelled values, and the range of the prepared other rows.
WITH cells AS (
    SELECT feature, target IS NOT NULL AS is_labelled, CASE WHEN isfinite(value) THEN value END AS value
    FROM {matrix_cells}
), filled AS (
    SELECT feature, is_labelled, fill_value, coalesce(value, fill_value) AS x
    FROM cells
    JOIN (SELECT feature, median(value) AS fill_value FROM cells WHERE is_labelled AND value IS NOT NULL
          GROUP BY feature) USING (feature)
)
SELECT feature, fill_value, avg(x) FILTER (is_labelled) AS centre,
       if(count(DISTINCT x) FILTER (is_labelled) = 1, 1, stddev_pop(x) FILTER (is_labelled)) AS spread,
       (min(x) FILTER (NOT is_labelled) - centre) / spread AS score_min,
       (max(x) FILTER (NOT is_labelled) - centre) / spread AS score_max
FROM filled GROUP BY feature, fill_value
