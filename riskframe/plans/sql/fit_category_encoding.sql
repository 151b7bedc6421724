-- uses: model_cells
SELECT feature, text AS category, count(*) AS train_count,
    row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, text) = 1 AS is_fill,
    (row_number() OVER (PARTITION BY feature ORDER BY text) - 1)::INTEGER AS category_index
FROM model_cells
WHERE split_name = 'train' AND is_text AND text IS NOT NULL
GROUP BY feature, text
