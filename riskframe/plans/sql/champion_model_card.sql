-- uses: score_applicants, stratified_holdout_split
WITH cases AS (
    SELECT target, default_probability AS score, score >= 0.5 AS flagged,
        (rank() OVER (ORDER BY score) + count(*) OVER (ORDER BY score)) / 2 AS midrank,
        avg(target) OVER (ORDER BY score DESC) AS hit_rate
    FROM score_applicants JOIN stratified_holdout_split USING (sk_id_curr)
    WHERE split_name = 'holdout' AND target IN (0, 1)
), swept AS (
    SELECT k::DOUBLE / 100 AS threshold,
        2 * count(*) FILTER (score >= k::DOUBLE / 100 AND target = 1)
            / greatest(count(*) FILTER (score >= k::DOUBLE / 100) + sum(target), 1) AS f1
    FROM cases, range(5, 96) grid(k) GROUP BY k
)
SELECT 'stored_trees' AS model_name, 'application+bureau' AS feature_set, true AS requires_bureau,
    'application_train' AS primary_table, 'bureau' AS history_table, 0.2::DOUBLE AS holdout_share, 42 AS split_seed,
    (SELECT count(*) FROM stratified_holdout_split WHERE split_name != 'holdout') AS train_count,
    (SELECT count(*) FROM stratified_holdout_split WHERE split_name = 'holdout') AS holdout_count,
    0.5::DOUBLE AS default_threshold,
    count(*) FILTER (flagged AND target = 1) AS tp, count(*) FILTER (flagged AND target = 0) AS fp,
    count(*) FILTER (NOT flagged AND target = 1) AS fn, count(*) FILTER (NOT flagged AND target = 0) AS tn,
    tp + fp AS flagged_count, coalesce((tp + tn) / nullif(count(*), 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
    avg(hit_rate) FILTER (target = 1) AS average_precision,
    (SELECT first(threshold ORDER BY swept.f1 DESC, threshold) FROM swept) AS operating_threshold
FROM cases
