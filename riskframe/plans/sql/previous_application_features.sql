SELECT sk_id_curr, count(sk_id_prev) AS prev_app_count,
    count(sk_id_prev) FILTER (name_contract_status = 'Approved') AS prev_app_approved_count,
    count(sk_id_prev) FILTER (name_contract_status = 'Refused') AS prev_app_refused_count,
    prev_app_approved_count / nullif(prev_app_count, 0) AS prev_app_approval_rate,
    prev_app_refused_count / nullif(prev_app_count, 0) AS prev_app_refusal_rate,
    avg(amt_application) FILTER (isfinite(amt_application)) AS prev_app_mean_amt_application,
    avg(amt_credit) FILTER (isfinite(amt_credit)) AS prev_app_mean_amt_credit,
    avg(amt_credit / nullif(amt_application, 0)) FILTER (isfinite(amt_credit) AND isfinite(amt_application))
        AS prev_app_credit_to_application_ratio_mean,
    avg(days_decision) AS prev_app_mean_days_decision,
    CASE WHEN max(days_decision) >= -365 THEN count(sk_id_prev) FILTER (days_decision >= -365) END
        AS prev_app_recent_application_count
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
