-- uses: compare_models
SELECT model_name, metric, metric_value, max(metric_value) OVER (PARTITION BY metric) AS best_value,
    coalesce(metric_value = best_value, false) AS is_best
FROM compare_models
UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (roc_auc, average_precision, precision_default, recall_default, f1_default, f1_at_optimal)
)
