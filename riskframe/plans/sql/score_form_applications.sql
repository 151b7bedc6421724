-- uses: tree_decisions
SELECT DISTINCT event_id, sk_id_curr, default_probability, predicted_class, risk_tier, review_recommendation
FROM application_feed JOIN tree_decisions ON subject = 'form' AND id = event_id
