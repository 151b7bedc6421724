-- uses: champion_cases, champion_manifest
WITH policies(policy_name, threshold, percentage) AS (
    SELECT 'default', default_threshold, NULL FROM champion_manifest
    UNION ALL SELECT 'f1_optimal', f1_optimal_threshold, NULL FROM champion_manifest
    UNION ALL SELECT 'cost_min', cost_min_threshold, NULL FROM champion_manifest
    UNION ALL SELECT 'top_' || p, NULL, p FROM (VALUES (10), (15), (20)) shares(p)
)
SELECT policy_name, threshold, percentage::DOUBLE / 100 AS capacity,
    count(*) FILTER (chosen) AS reviewed, count(*) FILTER (chosen AND target = 1) AS captured,
    reviewed - captured AS false_reviews, count(*) FILTER (NOT chosen AND target = 1) AS missed,
    reviewed / count(*) AS review_rate, captured / nullif(captured + missed, 0) AS capture_rate,
    false_reviews / nullif(reviewed, 0) AS false_review_rate,
    coalesce(captured / nullif(reviewed, 0), 0) AS "precision", coalesce(capture_rate, 0) AS recall,
    coalesce(2 * captured / nullif(reviewed + captured + missed, 0), 0) AS f1,
    10 * missed + false_reviews AS total_cost
FROM (
    SELECT *, coalesce(score >= threshold, place <= (n * percentage + 99) // 100) AS chosen
    FROM policies, champion_cases
)
GROUP BY policy_name, threshold, percentage
