WITH months AS (
    SELECT sk_id_curr, sk_dpd, CASE WHEN isfinite(COLUMNS('^amt_')) THEN COLUMNS('^amt_') END
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) AS cc_record_count, avg(amt_balance) AS cc_mean_balance,
    max(amt_balance) AS cc_max_balance, avg(amt_credit_limit_actual) AS cc_mean_credit_limit,
    avg(amt_balance / nullif(amt_credit_limit_actual, 0)) AS cc_utilization_mean,
    max(amt_balance / nullif(amt_credit_limit_actual, 0)) AS cc_utilization_max,
    avg(sk_dpd) AS cc_dpd_mean, max(sk_dpd) AS cc_dpd_max, avg(amt_drawings_atm_current) AS cc_atm_drawings_mean,
    avg(amt_payment_current / nullif(amt_inst_min_regularity, 0)) AS cc_payment_ratio_mean
FROM months
GROUP BY sk_id_curr
