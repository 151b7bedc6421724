-- uses: threshold_cells
SELECT model_name, threshold, tp, fp, fn, tn, f1, 10 * fn + fp AS cost_lender, 3 * fn + 3 * fp AS cost_balanced
FROM threshold_cells
