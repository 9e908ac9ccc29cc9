-- Proposed values, clamped and rounded. Adding 0 times a value keeps it null through least and greatest.
SELECT trial_id, try_cast(round_even(num_leaves, 0) AS INT) AS num_leaves,
       least(greatest(learning_rate, 0), 0.5) + 0 * learning_rate AS learning_rate,
       least(greatest(subsample, 0), 1) + 0 * subsample AS subsample,
       greatest(reg_alpha, 0) + 0 * reg_alpha AS reg_alpha,
       greatest(reg_lambda, 0) + 0 * reg_lambda AS reg_lambda,
       least(greatest(colsample_bytree, 0), 1) + 0 * colsample_bytree AS colsample_bytree,
       least(greatest(min_split_gain, 0), 0.2) + 0 * min_split_gain AS min_split_gain,
       least(greatest(min_child_weight, 0), 50) + 0 * min_child_weight AS min_child_weight,
       floor(least(greatest(min_data_in_leaf, 5), 500) + 0 * min_data_in_leaf)::INT AS min_data_in_leaf
FROM {trial_parameters} WHERE params IS NOT NULL
