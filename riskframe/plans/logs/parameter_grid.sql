-- A grid position's digits, taken from the fastest axis to the slowest.
WITH digits AS (
    SELECT trial_id, grid_position,
           CASE WHEN grid_position BETWEEN 0 AND 38609999999999999 THEN grid_position END AS p9,
           p9 // 99 AS p8, p8 // 20 AS p7, p7 // 20 AS p6, p6 // 30 AS p5, p5 // 50 AS p4, p4 // 50 AS p3,
           p3 // 100 AS p2, p2 // 1000 AS p1
    FROM tuning_trials WHERE grid_position IS NOT NULL
)
SELECT trial_id, grid_position, (20 + p1)::INT AS num_leaves,
       exp(ln(0.005) + p2 % 1000 / 999 * ln(100)) AS learning_rate, 0.5 + p3 % 100 / 198 AS subsample,
       p4 % 50 / 49 AS reg_alpha, p5 % 50 / 49 AS reg_lambda, 0.5 + p6 % 30 / 58 AS colsample_bytree,
       p7 % 20 / 95 AS min_split_gain, p8 % 20 * 50 / 19 AS min_child_weight,
       (5 + p9 % 99 * 5)::INT AS min_data_in_leaf
FROM digits
