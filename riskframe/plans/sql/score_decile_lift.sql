-- uses: champion_cases
SELECT decile, count(*) AS applicant_count, sum(target)::BIGINT AS default_count, avg(target) AS default_rate,
    avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score,
    default_rate / nullif((SELECT avg(target) FROM champion_cases), 0) AS lift,
    sum(count(*)) OVER (ORDER BY decile) / sum(count(*)) OVER () AS cumulative_applicant_share,
    sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS cumulative_capture_rate
FROM champion_cases
GROUP BY decile
