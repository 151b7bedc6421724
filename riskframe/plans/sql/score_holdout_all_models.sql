-- uses: linear_holdout_scores, score_applicants
SELECT 'stored_linear' AS model_name, sk_id_curr, target, score FROM linear_holdout_scores
UNION ALL
SELECT 'stored_trees', sk_id_curr, target, default_probability
FROM linear_holdout_scores JOIN score_applicants USING (sk_id_curr)
