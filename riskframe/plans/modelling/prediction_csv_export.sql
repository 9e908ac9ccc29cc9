-- The mean of each test applicant's valid bought-in scores.
SELECT sk_id_curr,
       list_avg([score FOR score IN [ext_score_1, ext_score_2, ext_score_3] IF score BETWEEN 0 AND 1]) AS target
FROM application_test
