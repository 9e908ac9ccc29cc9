-- The AUC of each bought-in score by occupation and pooled, from the sum of the positives' mid-ranks.
WITH scores AS (
    SELECT score_name, occupation, target, CASE WHEN target IS NOT NULL AND NOT isnan(score) THEN score END AS x
    FROM application_train UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
), scoped AS (
    SELECT *, 'group' AS scope, coalesce(occupation, 'nan') AS group_name FROM scores WHERE x IS NOT NULL
    UNION ALL SELECT *, 'pooled', 'all' FROM scores
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY score_name, scope, group_name ORDER BY x NULLS LAST)
              + (count(*) OVER (PARTITION BY score_name, scope, group_name, x) - 1) / 2 AS mid_rank
    FROM scoped
)
SELECT score_name, scope, group_name,
       count(x) FILTER (target = 1) AS positives, count(x) FILTER (target = 0) AS negatives,
       (sum(mid_rank) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY score_name, scope, group_name
