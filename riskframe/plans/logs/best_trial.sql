-- The first trial of each search's leaderboard.
SELECT search_id, trial_count, finished_count, trial_id AS best_trial_id, auc_score, n_estimators
FROM (SELECT search_id, count(*) AS trial_count, count(*) FILTER (NOT isnan(loss)) AS finished_count
      FROM tuning_trials GROUP BY search_id)
LEFT JOIN (SELECT * FROM {trials_wide_ranked} WHERE trial_rank = 1) USING (search_id)
