WITH logged AS (
    SELECT DISTINCT model_name, sk_id_curr, date_trunc('month', scored_at)::DATE AS cohort_month,
        CASE WHEN nullif(score, 'nan') BETWEEN 0 AND 1 THEN score END AS risk,
        CASE WHEN target IN (0, 1) THEN target END AS outcome
    FROM model_scores
)
SELECT model_name, cohort_month,
    CASE WHEN risk IS NULL THEN 'Failed' WHEN risk < 0.30 THEN 'Low' WHEN risk < 0.59 THEN 'Medium' ELSE 'High' END AS risk_tier,
    count(*) AS applicant_count, count(outcome) AS outcome_count, avg(outcome) AS observed_default_rate,
    avg(risk) FILTER (outcome IS NOT NULL) AS mean_predicted_risk, avg(pow(risk - outcome, 2)) AS brier_score
FROM logged
GROUP BY ALL
