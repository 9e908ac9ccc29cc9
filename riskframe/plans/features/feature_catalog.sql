-- Every feature, with the table that its prefix stands for.
SELECT feature, kind,
       CASE split_part(feature, '_', 1)
           WHEN 'buro' THEN 'bureau' WHEN 'active' THEN 'bureau' WHEN 'closed' THEN 'bureau'
           WHEN 'prev' THEN 'previous_application' WHEN 'pos' THEN 'pos_cash_balance'
           WHEN 'instal' THEN 'installments_payments' WHEN 'cc' THEN 'credit_card_balance'
           ELSE 'application'
       END AS origin,
       (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_no
FROM (SELECT DISTINCT feature, kind FROM {feature_values})
