-- uses: champion_cases
WITH cohorts AS (
    SELECT date_trunc('month', scored_at)::DATE AS cohort_month,
        coalesce(name_contract_type, '(unknown)') AS product, score, target
    FROM champion_cases
), ranked AS (
    SELECT *,
        (rank() OVER (PARTITION BY cohort_month, product ORDER BY score)
            + count(*) OVER (PARTITION BY cohort_month, product ORDER BY score)) / 2 AS midrank,
        avg(target) OVER (PARTITION BY cohort_month, product ORDER BY score DESC) AS hit_rate
    FROM cohorts
)
SELECT cohort_month, product, count(*) AS case_count, avg(target) AS default_rate, avg(score) AS mean_score,
    avg(pow(score - target, 2)) AS brier_score,
    (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
    avg(hit_rate) FILTER (target = 1) AS average_precision
FROM ranked
GROUP BY cohort_month, product
