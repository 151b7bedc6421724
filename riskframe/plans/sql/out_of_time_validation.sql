-- uses: labelled_cases
WITH monthly AS (
    SELECT model_name, date_trunc('month', scored_at)::DATE AS cohort_month, k,
        count(*) FILTER (score >= k::DOUBLE / 100 AND target = 1) AS tp,
        count(*) FILTER (score >= k::DOUBLE / 100 AND target = 0) AS fp,
        count(*) FILTER (score < k::DOUBLE / 100 AND target = 1) AS fn,
        count(*) FILTER (score < k::DOUBLE / 100 AND target = 0) AS tn,
        min(10 * fn + fp) OVER (PARTITION BY model_name, cohort_month) AS least_cost
    FROM labelled_cases, range(5, 96) grid(k)
    GROUP BY 1, 2, 3
), history AS (
    SELECT m.model_name, m.cohort_month, m.k, sum(h.tp + h.fp + h.fn + h.tn)::BIGINT AS history_count,
        coalesce(2 * sum(h.tp) / nullif(sum(2 * h.tp + h.fp + h.fn), 0), 0) AS f1, sum(10 * h.fn + h.fp) AS cost
    FROM monthly m JOIN monthly h ON h.model_name = m.model_name AND h.k = m.k AND h.cohort_month < m.cohort_month
    GROUP BY ALL
), chosen AS (
    SELECT model_name, cohort_month, history_count, unnest(['default', 'f1_optimal', 'cost_min']) AS policy_name,
        unnest([50, first(k ORDER BY f1 DESC, k), first(k ORDER BY cost, k)]) AS k
    FROM history GROUP BY 1, 2, 3
)
SELECT model_name, cohort_month, policy_name, history_count, k::DOUBLE / 100 AS threshold, tp, fp, fn, tn,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, 10 * fn + fp AS total_cost,
    total_cost - least_cost AS excess_cost
FROM chosen JOIN monthly USING (model_name, cohort_month, k)
