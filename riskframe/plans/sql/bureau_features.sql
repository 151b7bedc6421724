SELECT sk_id_curr, count(sk_id_bureau) AS bureau_loan_count,
    count(sk_id_bureau) FILTER (credit_active = 'Active') AS bureau_active_loan_count,
    count(sk_id_bureau) FILTER (credit_active = 'Closed') AS bureau_closed_loan_count,
    count(sk_id_bureau) FILTER (cnt_credit_prolong > 0) AS bureau_prolonged_loan_count,
    coalesce(avg(days_credit), 0) AS bureau_avg_days_credit,
    coalesce(avg(days_credit_enddate) FILTER (isfinite(days_credit_enddate)), 0) AS bureau_avg_days_credit_enddate,
    coalesce(max(credit_day_overdue), 0) AS bureau_max_days_overdue,
    coalesce(avg(credit_day_overdue), 0) AS bureau_mean_days_overdue,
    coalesce(sum(amt_credit_sum) FILTER (isfinite(amt_credit_sum)), 0) AS bureau_sum_amt_credit_sum,
    coalesce(sum(amt_credit_sum_debt) FILTER (isfinite(amt_credit_sum_debt)), 0) AS bureau_sum_amt_credit_sum_debt,
    coalesce(sum(amt_credit_sum_overdue) FILTER (isfinite(amt_credit_sum_overdue)), 0)
        AS bureau_sum_amt_credit_sum_overdue,
    bureau_sum_amt_credit_sum_debt / nullif(bureau_sum_amt_credit_sum, 0) AS bureau_active_debt_ratio,
    bureau_active_loan_count / nullif(bureau_loan_count, 0) AS bureau_credit_active_ratio
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
