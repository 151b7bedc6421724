-- uses: tree_decisions
SELECT sk_id_curr, default_probability, 0.66::DOUBLE AS operating_threshold, predicted_class, risk_tier,
    review_recommendation, target AS actual_target
FROM application_train JOIN tree_decisions ON subject = 'application' AND id = sk_id_curr
