-- uses: threshold_cells
SELECT model_name, threshold, tp, fp, fn, tn, tp + fp AS flagged_count, accuracy, "precision", recall, f1
FROM threshold_cells
WHERE k IN (20, 30, 50, 70)
