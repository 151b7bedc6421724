-- uses: review_queue
SELECT sk_id_curr, k::DOUBLE / 10 AS threshold, score >= threshold AS flagged,
    if(flagged, review_recommendation, 'Standard processing queue') AS recommendation
FROM review_queue, range(2, 8) grid(k)
