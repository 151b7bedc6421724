-- uses: review_queue
WITH sorted AS (SELECT list(score ORDER BY score) AS scores, count(*) AS n FROM review_queue),
cuts AS (
    SELECT c, (n - 1) * (100 - c) AS hundredths, scores[hundredths // 100 + 1] AS low,
        scores[(hundredths + 99) // 100 + 1] AS high, low + (high - low) * (hundredths % 100 / 100) AS implied_threshold
    FROM sorted, range(1, 51) capacities(c)
)
SELECT c::INTEGER AS capacity_percent, implied_threshold,
    count(*) FILTER (score >= implied_threshold) AS review_count, review_count / count(*) AS review_rate
FROM cuts, review_queue
GROUP BY c, implied_threshold
