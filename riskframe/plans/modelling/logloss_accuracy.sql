-- Cross-entropy and accuracy of each bought-in score.
WITH scores AS (
    SELECT score_name, target, score, least(greatest(score, 1e-7), 1 - 1e-7) AS p,
           target IS NOT NULL AND score BETWEEN 0 AND 1 AS counts
    FROM application_train UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_score_1, ext_score_2, ext_score_3))
)
SELECT score_name, count(*) FILTER (counts) AS row_count,
       avg(-ln(if(target = 1, p, 1 - p))) FILTER (counts) AS log_loss,
       avg(((score > 0.5) = (target = 1))::INT) FILTER (counts) AS accuracy
FROM scores GROUP BY score_name
