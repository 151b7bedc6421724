SELECT sk_id_curr, count(*) AS pos_record_count, count(DISTINCT sk_id_prev) AS pos_contract_count,
    avg(sk_dpd) AS pos_dpd_mean, max(sk_dpd) AS pos_dpd_max,
    avg(sk_dpd_def) AS pos_dpd_def_mean, max(sk_dpd_def) AS pos_dpd_def_max,
    nullif(count(*) FILTER (name_contract_status = 'Active'), 0) AS pos_active_count,
    nullif(count(*) FILTER (name_contract_status = 'Completed'), 0) AS pos_completed_count
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
