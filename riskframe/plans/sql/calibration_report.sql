-- uses: champion_cases
WITH members(section, band, score, target) AS (
    SELECT 'overall', 'all', score, target FROM champion_cases
    UNION ALL SELECT 'decile', decile::VARCHAR, score, target FROM champion_cases
    UNION ALL SELECT 'tier', if(score < 0.30, 'Low', if(score < 0.59, 'Medium', 'High')), score, target FROM champion_cases
    UNION ALL SELECT *, NULL, NULL FROM (VALUES ('overall', 'all'), ('tier', 'Low'), ('tier', 'Medium'), ('tier', 'High'))
)
SELECT section, band, count(score) AS applicant_count, avg(target) AS observed_default_rate,
    avg(score) AS mean_predicted_risk, min(score) AS min_score, max(score) AS max_score,
    avg(score) - avg(target) AS calibration_error, avg(pow(score - target, 2)) AS brier_score
FROM members
GROUP BY section, band
