-- uses: labelled_cases
WITH pairs(base_model, new_model) AS (VALUES ('tuned', 'champion'), ('champion', 'relational')),
shared AS (
    SELECT base_model, a.target, unnest([false, true]) AS is_new, unnest([a.score, b.score]) AS score
    FROM pairs
    JOIN labelled_cases a ON a.model_name = base_model
    JOIN labelled_cases b ON b.model_name = new_model AND b.sk_id_curr = a.sk_id_curr AND b.target = a.target
), ranked AS (
    SELECT *, (rank() OVER upwards + count(*) OVER upwards) / 2 AS midrank
    FROM shared
    WINDOW upwards AS (PARTITION BY base_model, is_new ORDER BY score)
), quality AS (
    SELECT base_model, is_new, count(*) AS n,
        (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS auc
    FROM ranked
    GROUP BY base_model, is_new
)
SELECT base_model, new_model, coalesce(max(n), 0) AS shared_count,
    max(auc) FILTER (NOT is_new) AS base_auc, max(auc) FILTER (is_new) AS new_auc,
    new_auc - base_auc AS auc_lift, coalesce(auc_lift > 0, false) AS improved
FROM pairs LEFT JOIN quality USING (base_model)
GROUP BY base_model, new_model
