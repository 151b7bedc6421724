-- uses: linear_terms
WITH means AS (SELECT feature, avg(term) AS mean_term FROM linear_terms GROUP BY feature)
SELECT sk_id_curr, feature, if(abs(term - mean_term) < 1e-12, 0, term - mean_term) AS contribution,
    (SELECT sum(mean_term) FROM means) AS base_value
FROM linear_terms JOIN means USING (feature)
