-- uses: score_applicants
SELECT row_number() OVER (ORDER BY default_probability DESC, sk_id_curr) AS queue_position, sk_id_curr,
    default_probability AS score, risk_tier, predicted_class, operating_threshold, review_recommendation, actual_target
FROM score_applicants
