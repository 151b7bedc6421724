-- uses: linear_holdout_scores
WITH ranked AS (
    SELECT target, score >= 0.5 AS flagged,
        (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank,
        avg(target) OVER (ORDER BY score DESC) AS hit_rate
    FROM linear_holdout_scores
    WHERE target IN (0, 1)
)
SELECT count(*) AS case_count,
    count(*) FILTER (flagged AND target = 1) AS tp, count(*) FILTER (flagged AND target = 0) AS fp,
    count(*) FILTER (NOT flagged AND target = 1) AS fn, count(*) FILTER (NOT flagged AND target = 0) AS tn,
    coalesce((tp + tn) / nullif(case_count, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
    avg(hit_rate) FILTER (target = 1) AS average_precision
FROM ranked
