-- uses: review_queue
SELECT sk_id_curr, score, queue_position, risk_tier, review_recommendation FROM review_queue WHERE queue_position <= 25
