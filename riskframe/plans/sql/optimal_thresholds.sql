-- uses: threshold_cells
SELECT model_name, scenario, fn_cost, fp_cost,
    first(threshold ORDER BY fn_cost * fn + fp_cost * fp, k) AS cost_min_threshold,
    min(fn_cost * fn + fp_cost * fp) AS min_cost,
    first(threshold ORDER BY f1 DESC, k) AS f1_optimal_threshold, max(f1) AS f1_at_optimal,
    first(fn_cost * fn + fp_cost * fp ORDER BY f1 DESC, k) AS cost_at_f1_optimal
FROM threshold_cells,
    (VALUES ('lender', 10, 1), ('balanced', 3, 3), ('precision_focused', 1, 3)) scenarios(scenario, fn_cost, fp_cost)
GROUP BY ALL
