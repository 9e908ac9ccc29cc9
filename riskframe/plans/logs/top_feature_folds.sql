-- The per-fold rows of each run's 40 leading features.
SELECT run_id, fold, feature, importance, feature_rank,
       (row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature, fold))::INT AS row_rank
FROM fold_importances JOIN {mean_feature_importance} USING (run_id, feature) WHERE feature_rank <= 40
