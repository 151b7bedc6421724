-- uses: sensitive_groups, champion_manifest
WITH ranked AS (
    SELECT attribute, group_value, target, operating_threshold, score >= operating_threshold AS flagged,
        (rank() OVER (PARTITION BY attribute, group_value ORDER BY score)
            + count(*) OVER (PARTITION BY attribute, group_value ORDER BY score)) / 2 AS midrank,
        avg(target) OVER (PARTITION BY attribute, group_value ORDER BY score DESC) AS hit_rate
    FROM sensitive_groups, (SELECT operating_threshold FROM champion_manifest)
), measured AS (
    SELECT attribute, group_value, count(*) AS case_count,
        count(*) FILTER (flagged AND target = 1) AS tp, count(*) FILTER (flagged AND target = 0) AS fp,
        count(*) FILTER (NOT flagged AND target = 1) AS fn, count(*) FILTER (NOT flagged AND target = 0) AS tn,
        (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
        avg(hit_rate) FILTER (target = 1) AS average_precision,
        avg(flagged::INTEGER) AS flagged_rate, avg(target) AS default_rate,
        fp / nullif(fp + tn, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate,
        operating_threshold
    FROM ranked
    GROUP BY attribute, group_value, operating_threshold
)
SELECT * EXCLUDE (operating_threshold),
    (max(false_positive_rate) OVER w - min(false_positive_rate) OVER w)
        + (max(false_negative_rate) OVER w - min(false_negative_rate) OVER w) AS equalized_odds_gap,
    operating_threshold, coalesce(equalized_odds_gap > 0.05, false) AS disparity_flag
FROM measured
WINDOW w AS (PARTITION BY attribute)
