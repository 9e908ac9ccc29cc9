-- Dates without the no-date marker, and the asked-to-offered ratio. A divisor of -0 counts as 0.
SELECT sk_id_prev, sk_id_curr,
       nullif(CASE WHEN NOT isnan(COLUMNS('^days_(first|last|termination)'))
                   THEN COLUMNS('^days_(first|last|termination)') END, 365243),
       CASE amt_application / if(amt_credit = 0, 0, amt_credit)
            WHEN 'inf'::DOUBLE THEN 100 WHEN 'nan'::DOUBLE THEN NULL
            ELSE amt_application / if(amt_credit = 0, 0, amt_credit) END AS app_credit_perc
FROM previous_application
