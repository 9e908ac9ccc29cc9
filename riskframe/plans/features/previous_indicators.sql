-- One row per earlier application and indicator.
WITH cells AS (
    UNPIVOT (SELECT sk_id_prev, sk_id_curr,
                    coalesce(COLUMNS(['product_kind', 'decision', 'loan_purpose', 'sales_channel', 'price_band']),
                             'nan')
             FROM previous_application)
    ON COLUMNS(* EXCLUDE (sk_id_prev, sk_id_curr)) INTO NAME column_name VALUE own
)
SELECT sk_id_prev, sk_id_curr, column_name, category, (own = category)::INT AS indicator
FROM cells
JOIN (SELECT column_name, own AS category FROM cells UNION SELECT column_name, 'nan' FROM cells) USING (column_name)
