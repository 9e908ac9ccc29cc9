-- Every trial with the last finite amount proposed for each parameter.
WITH entries AS (
    SELECT trial_id, unnest(params, recursive := true), generate_subscripts(params, 1) AS place FROM tuning_trials
), latest AS (
    SELECT trial_id, param, CASE WHEN isfinite(amount) THEN amount END AS amount
    FROM entries QUALIFY row_number() OVER (PARTITION BY trial_id, param ORDER BY place DESC) = 1
), wide AS (
    PIVOT latest
    ON param IN ('num_leaves', 'learning_rate', 'subsample', 'reg_alpha', 'reg_lambda', 'colsample_bytree',
                 'min_split_gain', 'min_child_weight', 'min_data_in_leaf')
    USING max(amount) GROUP BY trial_id
)
SELECT * FROM tuning_trials LEFT JOIN wide USING (trial_id)
