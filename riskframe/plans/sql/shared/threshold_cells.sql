-- Each model's confusion cells and measures at every threshold from 0.05 to 0.95.
-- uses: labelled_cases
SELECT model_name, k, k::DOUBLE / 100 AS threshold,
    count(*) FILTER (score >= k::DOUBLE / 100 AND target = 1) AS tp,
    count(*) FILTER (score >= k::DOUBLE / 100 AND target = 0) AS fp,
    count(*) FILTER (score < k::DOUBLE / 100 AND target = 1) AS fn,
    count(*) FILTER (score < k::DOUBLE / 100 AND target = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM labelled_cases, range(5, 96) grid(k)
GROUP BY model_name, k
