-- uses: threshold_cells
SELECT model_name, threshold, tp, fp, fn, "precision", recall, f1,
    CASE WHEN k < 30 THEN 'Very aggressive screening'
         WHEN k < 59 THEN 'Broad manual review queue' ELSE 'Balanced risk screening' END AS business_label
FROM threshold_cells
WHERE k BETWEEN 10 AND 90 AND k % 5 = 0
