-- uses: scored_rows
SELECT model_name, if(score < 0.30, 'Low Risk', if(score <= 0.59, 'Medium Risk', 'High Risk')) AS risk_tier,
    count(*) AS applicant_count, count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share
FROM scored_rows
GROUP BY model_name, risk_tier
