-- uses: scored_rows
SELECT sk_id_curr, score, row_number() OVER (ORDER BY score DESC, sk_id_curr) AS queue_position,
    (10 * (queue_position - 1) // count(*) OVER () + 1)::INTEGER AS decile,
    if(score < 0.30, 'Low Risk', if(score <= 0.59, 'Medium Risk', 'High Risk')) AS risk_tier,
    CASE WHEN score < 0.30 THEN 'Standard Processing'
         WHEN score <= 0.59 THEN 'Additional Review Recommended' ELSE 'Manual Risk Review Required' END AS tier_action,
    CASE WHEN score >= 0.66 THEN 'Route to manual review (high risk tier)'
         WHEN score >= 0.59 THEN 'Analyst review recommended due to high risk tier'
         ELSE 'Standard processing queue; no automated approval decision' END AS review_recommendation
FROM scored_rows
WHERE model_name = 'champion'
