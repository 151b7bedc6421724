-- uses: stream_score_applications
WITH latest AS (
    SELECT event_id, submitted_at::DATE AS queue_day
    FROM application_feed
    WHERE sk_id_curr IS NOT NULL AND submitted_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY submitted_at DESC, event_id DESC) = 1
)
SELECT sk_id_curr, event_id, queue_day, default_probability,
    row_number() OVER (PARTITION BY queue_day ORDER BY default_probability DESC, sk_id_curr) AS queue_position,
    queue_position <= (count(*) OVER (PARTITION BY queue_day) * 15 + 99) // 100 AS within_capacity
FROM latest JOIN stream_score_applications USING (event_id)
