-- How many cells each cleaning rule meets.
WITH rules (table_name, column_name, comparison, threshold) AS (
    VALUES ('application', 'days_employed', 'equals', 365243::BIGINT),
           ('application', 'amt_income_total', 'equals', 117000000),
           ('application', 'obs_30_cnt_social_circle', 'equals', 348),
           ('application', 'obs_60_cnt_social_circle', 'equals', 344),
           ('application', 'amt_req_credit_bureau_qrt', 'equals', 261),
           ('application_test', 'region_rating_client_w_city', 'equals', -1),
           ('bureau', 'days_credit_enddate', 'below', -20000),
           ('bureau', 'days_enddate_fact', 'below', -4000),
           ('bureau', 'amt_credit_max_overdue', 'above', 10000000),
           ('bureau', 'amt_credit_sum', 'above', 10000000),
           ('bureau', 'amt_credit_sum_debt', 'below', 0),
           ('bureau', 'amt_credit_sum_debt', 'above', 50000000),
           ('bureau', 'amt_annuity', 'above', 10000000),
           ('previous_application', 'days_first_drawing', 'equals', 365243),
           ('previous_application', 'days_first_due', 'equals', 365243),
           ('previous_application', 'days_last_due_1st_version', 'equals', 365243),
           ('previous_application', 'days_last_due', 'equals', 365243),
           ('previous_application', 'days_termination', 'equals', 365243),
           ('credit_card_balance', 'amt_drawings_atm_current', 'below', 0),
           ('credit_card_balance', 'amt_drawings_current', 'below', 0)
)
SELECT rules.*, count(number) AS value_count,
       count(*) FILTER (CASE comparison WHEN 'equals' THEN number = threshold
                                        WHEN 'below' THEN number < threshold
                                        ELSE number > threshold END) AS hit_count
FROM rules LEFT JOIN {loan_cells} AS cells
    ON cells.column_name = rules.column_name AND starts_with(cells.table_name, rules.table_name)
GROUP BY ALL
