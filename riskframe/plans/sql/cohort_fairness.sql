-- uses: sensitive_groups
WITH rates AS (
    SELECT date_trunc('quarter', scored_at)::DATE AS cohort_quarter, attribute, group_value, count(*) AS n,
        avg((score >= 0.66)::INTEGER) FILTER (target = 0) AS fpr, avg((score < 0.66)::INTEGER) FILTER (target = 1) AS fnr
    FROM sensitive_groups
    GROUP BY ALL
)
SELECT cohort_quarter, attribute, count(*) AS group_count, sum(n)::BIGINT AS case_count,
    max(fpr) - min(fpr) AS fpr_gap, max(fnr) - min(fnr) AS fnr_gap, fpr_gap + fnr_gap AS equalized_odds_gap,
    coalesce(equalized_odds_gap > 0.05, false) AS disparity_flag
FROM rates
GROUP BY cohort_quarter, attribute
