-- uses: labelled_cases, threshold_cells
WITH ranked AS (
    SELECT model_name, target,
        (rank() OVER (PARTITION BY model_name ORDER BY score)
            + count(*) OVER (PARTITION BY model_name ORDER BY score)) / 2 AS midrank,
        avg(target) OVER (PARTITION BY model_name ORDER BY score DESC) AS hit_rate
    FROM labelled_cases
), quality AS (
    SELECT model_name, count(*) AS case_count,
        (avg(midrank) FILTER (target = 1) - (sum(target) + 1) / 2) / nullif(sum(1 - target), 0) AS roc_auc,
        avg(hit_rate) FILTER (target = 1) AS average_precision
    FROM ranked
    GROUP BY model_name
), best AS (
    FROM threshold_cells QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, k) = 1
), cheap AS (
    FROM threshold_cells QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY 10 * fn + fp, k) = 1
)
SELECT quality.*, half.precision AS precision_default, half.recall AS recall_default, half.f1 AS f1_default,
    best.threshold AS f1_optimal_threshold, best.f1 AS f1_at_optimal, best.precision AS precision_selected,
    best.recall AS recall_selected, best.tp + best.fp AS review_volume_selected, best.fn AS missed_defaults_selected,
    cheap.threshold AS cost_min_threshold, 10 * cheap.fn + cheap.fp AS min_cost,
    cheap.tp + cheap.fp AS review_volume_cost_min, cheap.fn AS missed_defaults_cost_min
FROM quality
JOIN (FROM threshold_cells WHERE k = 50) half USING (model_name)
JOIN best USING (model_name)
JOIN cheap USING (model_name)
