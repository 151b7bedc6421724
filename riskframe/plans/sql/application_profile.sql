-- uses: feature_cells
SELECT feature AS column_name, count(number) AS value_count, avg((number IS NULL)::INTEGER) AS missing_rate,
    avg(number) AS mean_value, median(number) AS median_value, min(number) AS min_value, max(number) AS max_value
FROM feature_cells
WHERE origin = 'raw' AND NOT is_text
GROUP BY feature
