-- Each search's finished trials, from the lowest loss.
SELECT trial_id, search_id, num_leaves, learning_rate, subsample, reg_alpha, reg_lambda, colsample_bytree,
       min_split_gain, min_child_weight, min_data_in_leaf, n_estimators, 1 - loss AS auc_score,
       (row_number() OVER (PARTITION BY search_id ORDER BY loss, trial_id))::INT AS trial_rank
FROM {trial_parameters} WHERE NOT isnan(loss)
