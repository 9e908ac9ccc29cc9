-- Each feature's mean importance and rank within its run.
SELECT run_id, feature, count(*)::INT AS fold_count, avg(importance) AS mean_importance,
       (row_number() OVER (PARTITION BY run_id ORDER BY avg(importance) DESC, feature))::INT AS feature_rank
FROM fold_importances GROUP BY run_id, feature
