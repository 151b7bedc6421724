-- The champion's cases with their place, from 1, by falling score.
-- uses: labelled_cases
SELECT *, row_number() OVER (ORDER BY score DESC, sk_id_curr) AS place, count(*) OVER () AS n,
    (10 * (place - 1) // n + 1)::INTEGER AS decile
FROM labelled_cases
WHERE model_name = 'champion'
