-- uses: feature_cells, stratified_holdout_split
WITH watched AS (
    SELECT feature, split_name, number
    FROM feature_cells JOIN stratified_holdout_split ON sk_id_curr = id
    WHERE feature IN (
        'ext_source_1', 'ext_source_2', 'ext_source_3', 'ext_source_mean', 'amt_credit', 'amt_income_total',
        'amt_annuity', 'credit_income_ratio', 'annuity_income_ratio', 'bureau_loan_count',
        'bureau_active_loan_count', 'bureau_closed_loan_count', 'bureau_prolonged_loan_count',
        'bureau_avg_days_credit', 'bureau_avg_days_credit_enddate'
    )
), expected AS (
    SELECT feature AS subject, number FROM watched WHERE split_name = 'train'
), actual AS (
    SELECT feature AS subject, 0 AS cohort, number FROM watched WHERE split_name = 'holdout'
), sorted AS (
    SELECT subject, list(number ORDER BY number) AS v, count(*) - 1 AS last
    FROM expected WHERE number IS NOT NULL GROUP BY subject
), edges AS (
    SELECT subject, list_sort(list_distinct(list_transform(range(11), lambda q:
        v[q * last // 10 + 1] + (v[(q * last + 9) // 10 + 1] - v[q * last // 10 + 1]) * (q * last % 10 / 10)
    )))[2:-2] AS cuts
    FROM sorted
), bins AS (
    SELECT subject, unnest(['-inf'::DOUBLE] || cuts) AS low, unnest(cuts || ['inf'::DOUBLE]) AS high FROM edges
), stability AS (
    SELECT subject, cohort, sum((a - e) * ln(a / e)) AS psi
    FROM (
        SELECT subject, low, greatest(avg((number > low AND number <= high)::INTEGER), 1e-6) AS e
        FROM expected JOIN bins USING (subject) WHERE number IS NOT NULL GROUP BY ALL
    ) JOIN (
        SELECT subject, cohort, low, greatest(avg((number > low AND number <= high)::INTEGER), 1e-6) AS a
        FROM actual JOIN bins USING (subject) WHERE number IS NOT NULL GROUP BY ALL
    ) USING (subject, low)
    GROUP BY ALL
)
SELECT feature, psi,
    CASE WHEN psi IS NULL THEN 'unavailable' WHEN psi < 0.10 THEN 'low shift'
         WHEN psi < 0.25 THEN 'moderate shift' ELSE 'high shift' END AS psi_label,
    avg((number IS NULL)::INTEGER) FILTER (split_name = 'train') AS train_missing_rate,
    avg((number IS NULL)::INTEGER) FILTER (split_name = 'holdout') AS holdout_missing_rate,
    holdout_missing_rate - train_missing_rate AS missing_rate_delta,
    avg(number) FILTER (split_name = 'train') AS train_mean,
    avg(number) FILTER (split_name = 'holdout') AS holdout_mean, holdout_mean - train_mean AS mean_delta,
    median(number) FILTER (split_name = 'train') AS train_median,
    median(number) FILTER (split_name = 'holdout') AS holdout_median, holdout_median - train_median AS median_delta
FROM watched LEFT JOIN stability ON subject = feature
GROUP BY feature, psi
