-- uses: scored_rows
WITH expected AS (
    SELECT model_name AS subject, score AS number FROM scored_rows WHERE scored_at < DATE '2024-01-01'
), actual AS (
    SELECT model_name AS subject, date_trunc('month', scored_at)::DATE AS cohort, score AS number
    FROM scored_rows
    WHERE scored_at >= DATE '2024-01-01'
), sorted AS (
    SELECT subject, list(number ORDER BY number) AS v, count(*) - 1 AS last
    FROM expected WHERE number IS NOT NULL GROUP BY subject
), edges AS (
    SELECT subject, list_sort(list_distinct(list_transform(range(11), lambda q:
        v[q * last // 10 + 1] + (v[(q * last + 9) // 10 + 1] - v[q * last // 10 + 1]) * (q * last % 10 / 10)
    )))[2:-2] AS cuts
    FROM sorted
), bins AS (
    SELECT subject, unnest(['-inf'::DOUBLE] || cuts) AS low, unnest(cuts || ['inf'::DOUBLE]) AS high FROM edges
), stability AS (
    SELECT subject, cohort, sum((a - e) * ln(a / e)) AS psi
    FROM (
        SELECT subject, low, greatest(avg((number > low AND number <= high)::INTEGER), 1e-6) AS e
        FROM expected JOIN bins USING (subject) WHERE number IS NOT NULL GROUP BY ALL
    ) JOIN (
        SELECT subject, cohort, low, greatest(avg((number > low AND number <= high)::INTEGER), 1e-6) AS a
        FROM actual JOIN bins USING (subject) WHERE number IS NOT NULL GROUP BY ALL
    ) USING (subject, low)
    GROUP BY ALL
)
SELECT subject AS model_name, cohort AS cohort_month, count(*) AS score_count,
    avg(number) - (SELECT avg(e.number) FROM expected e WHERE e.subject = a.subject) AS mean_delta,
    psi,
    CASE WHEN psi IS NULL THEN 'unavailable' WHEN psi < 0.10 THEN 'low shift'
         WHEN psi < 0.25 THEN 'moderate shift' ELSE 'high shift' END AS psi_label
FROM actual a LEFT JOIN stability USING (subject, cohort)
GROUP BY a.subject, cohort, psi
