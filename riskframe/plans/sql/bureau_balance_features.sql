WITH owners AS (SELECT sk_id_bureau, min(sk_id_curr) AS sk_id_curr FROM bureau GROUP BY sk_id_bureau)
SELECT sk_id_curr, count(*) AS bureau_balance_record_count,
    count(DISTINCT (sk_id_bureau, months_balance)) FILTER (months_balance IS NOT NULL)
        / count(DISTINCT sk_id_bureau) AS bureau_balance_months_observed_mean,
    count(*) FILTER (status IN ('1', '2', '3', '4', '5')) AS bureau_balance_late_status_count,
    count(*) FILTER (status = 'C') AS bureau_balance_status_c_count,
    count(*) FILTER (status = 'X') AS bureau_balance_status_x_count,
    bureau_balance_late_status_count / count(*) AS bureau_balance_late_status_rate
FROM bureau_balance JOIN owners USING (sk_id_bureau)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
