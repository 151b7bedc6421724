-- uses: score_form_applications
SELECT event_id, sk_id_curr, default_probability, k::DOUBLE / 10 AS threshold,
    default_probability >= threshold AS flagged,
    if(flagged, review_recommendation, 'Standard processing queue') AS recommendation
FROM score_form_applications, range(2, 8) grid(k)
