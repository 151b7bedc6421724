-- uses: compare_models
SELECT model_name, 'application+bureau' AS feature_set, roc_auc, average_precision,
    0.5::DOUBLE AS default_threshold, 0.3::DOUBLE AS tier_low, 0.59::DOUBLE AS tier_medium,
    f1_optimal_threshold, f1_at_optimal, cost_min_threshold, min_cost,
    'f1_optimal_threshold' AS threshold_policy, f1_optimal_threshold AS operating_threshold
FROM compare_models
WHERE model_name = 'champion'
