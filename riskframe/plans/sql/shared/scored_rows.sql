-- The score log without repeats and failed scores.
-- NaN is named because DuckDB skips a bound that a file's statistics, which ignore NaN, seem to meet.
SELECT DISTINCT * FROM model_scores WHERE nullif(score, 'nan') BETWEEN 0 AND 1
