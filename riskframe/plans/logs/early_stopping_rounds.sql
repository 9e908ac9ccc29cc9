-- The round at which each fold stops, and the best one up to there.
WITH progress AS (
    SELECT *, arg_max(round_no, (auc, -round_no)) OVER so_far AS best_round, max(auc) OVER so_far AS best_auc
    FROM (SELECT DISTINCT * FROM validation_curves WHERE NOT isnan(auc))
    WINDOW so_far AS (PARTITION BY run_id, fold ORDER BY round_no)
)
SELECT run_id, fold, best_round, best_auc, round_no AS stop_round, round_no - best_round >= 200 AS stopped_early
FROM progress
QUALIFY row_number() OVER (PARTITION BY run_id, fold
                           ORDER BY stopped_early DESC, if(stopped_early, round_no, -round_no)) = 1
