-- Early stopping on each run's mean curve, over the rounds that all its folds have.
WITH points AS (
    SELECT *, (count(DISTINCT fold) OVER (PARTITION BY run_id))::INT AS fold_count
    FROM (SELECT DISTINCT * FROM validation_curves WHERE auc BETWEEN 0 AND 1 AND NOT isnan(auc))
), means AS (
    SELECT run_id, fold_count, round_no, round(avg(auc), 9) AS mean
    FROM points GROUP BY run_id, fold_count, round_no HAVING count(*) = fold_count
), progress AS (
    SELECT *, arg_max(round_no, (mean, -round_no)) OVER so_far AS n_estimators, max(mean) OVER so_far AS auc_score
    FROM means WINDOW so_far AS (PARTITION BY run_id ORDER BY round_no)
)
SELECT run_id, patience, fold_count, n_estimators, auc_score, round_no AS stop_round,
       round_no - n_estimators >= patience AS stopped_early
FROM (SELECT *, unnest([100, 200]) AS patience FROM progress)
QUALIFY row_number() OVER (PARTITION BY run_id, patience
                           ORDER BY stopped_early DESC, if(stopped_early, round_no, -round_no)) = 1
