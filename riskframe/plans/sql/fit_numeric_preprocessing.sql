-- uses: model_cells
WITH training AS (
    SELECT feature, number, median(number) OVER (PARTITION BY feature) AS fill_value
    FROM model_cells
    WHERE split_name = 'train' AND NOT is_text
)
SELECT feature, count(*) - count(number) AS missing_count, fill_value,
    fill_value + avg(coalesce(number - fill_value, 0)) AS center,
    if(min(number) = max(number), 1, stddev_pop(coalesce(number, fill_value))) AS spread
FROM training
WHERE fill_value IS NOT NULL
GROUP BY feature, fill_value
