WITH payments AS (
    SELECT sk_id_curr,
        if(days_entry_payment < days_instalment, 0, days_entry_payment::BIGINT - days_instalment) AS delay,
        CASE WHEN isfinite(amt_payment) THEN amt_payment END AS paid,
        CASE WHEN isfinite(amt_instalment) THEN amt_instalment END AS due
    FROM installments_payments
    WHERE sk_id_curr IS NOT NULL
)
SELECT sk_id_curr, count(*) AS inst_payment_count,
    count(*) FILTER (delay > 0) AS inst_late_payment_count,
    inst_late_payment_count / inst_payment_count AS inst_late_payment_rate,
    avg(delay) AS inst_mean_payment_delay, max(delay) AS inst_max_payment_delay,
    count(*) FILTER (paid < due) AS inst_underpayment_count,
    inst_underpayment_count / inst_payment_count AS inst_underpayment_rate,
    avg(paid / nullif(due, 0)) AS inst_payment_ratio_mean, min(paid / nullif(due, 0)) AS inst_payment_ratio_min,
    coalesce(sum(paid), 0) AS inst_total_payment_amount
FROM payments
GROUP BY sk_id_curr
