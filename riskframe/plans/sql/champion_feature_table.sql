-- uses: application_features, bureau_features
SELECT a.sk_id_curr, a.target, f.* EXCLUDE (sk_id_curr), coalesce(COLUMNS('^bureau_'), 0)
FROM application_train a
JOIN application_features f USING (sk_id_curr)
LEFT JOIN bureau_features USING (sk_id_curr)
