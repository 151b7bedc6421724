-- uses: threshold_cells
SELECT request::DOUBLE AS requested_threshold, threshold, tp, fp, fn, tn, "precision", recall, f1,
    fp / nullif(fp + tn, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate,
    10 * fn + fp AS total_cost,
    first_value(10 * fn + fp) OVER (PARTITION BY request ORDER BY f1 DESC, k) AS cost_at_f1_optimal
FROM threshold_cells, (VALUES (0.5), (0.657), (0.99)) requests(request)
WHERE model_name = 'champion'
QUALIFY row_number() OVER (PARTITION BY request ORDER BY abs(k - 100 * request), k) = 1
