-- Each earlier application's indicators, with "missing" last in every column's block.
SELECT sk_id_prev,
       list(indicator ORDER BY
            list_position(['product_kind', 'decision', 'loan_purpose', 'sales_channel', 'price_band'], column_name),
            category = 'nan', category) AS indicators
FROM {previous_indicators} GROUP BY sk_id_prev
