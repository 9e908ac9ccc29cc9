-- Statistics of each applicant's earlier applications.
WITH cleaned AS (
    SELECT c.sk_id_curr, c.app_credit_perc, c.days_last_due_1st_version, c.days_last_due,
           CASE WHEN NOT isnan(COLUMNS('^(amt_|hour_|rate_|days_decision|cnt_payment)'))
                THEN COLUMNS('^(amt_|hour_|rate_|days_decision|cnt_payment)') END
    FROM {previous_application_cleaning} AS c JOIN previous_application USING (sk_id_prev)
)
SELECT sk_id_curr,
       min(COLUMNS('^(?:amt|app|hour|rate|days)_.*')) AS "prev_\0_min",
       max(COLUMNS('^(?:amt|app|hour|rate|days)_.*')) AS "prev_\0_max",
       nullif(avg(COLUMNS('^(?:amt|app|hour|rate|days|cnt)_.*')), 'nan'::DOUBLE) AS "prev_\0_mean",
       CASE WHEN NOT bool_or(isinf(app_credit_perc))
            THEN var_samp(app_credit_perc) FILTER (isfinite(app_credit_perc)) END AS prev_app_credit_perc_var,
       coalesce(sum(cnt_payment), 0) AS prev_cnt_payment_sum
FROM cleaned GROUP BY sk_id_curr
