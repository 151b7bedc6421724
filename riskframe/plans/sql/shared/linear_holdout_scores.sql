-- The stored linear model's score for each holdout applicant.
-- uses: linear_terms, stratified_holdout_split
SELECT sk_id_curr, target, 1 / (1 + exp(-sum(term ORDER BY feature))) AS score
FROM linear_terms JOIN stratified_holdout_split USING (sk_id_curr)
WHERE split_name = 'holdout'
GROUP BY sk_id_curr, target
