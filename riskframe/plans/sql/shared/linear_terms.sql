-- What each feature adds to each applicant's log-odds in the stored linear model.
-- uses: feature_cells
WITH weights AS (SELECT feature, unnest(categories, recursive := true) FROM model_features)
SELECT c.id AS sk_id_curr, f.feature,
    if(f.kind = 'text', coalesce(w.weight, 0), f.weight * (coalesce(c.number, f.fill_number) - f.center) / f.spread) AS term
FROM feature_cells c
JOIN model_features f USING (feature)
LEFT JOIN weights w ON w.feature = f.feature AND w.category = coalesce(c.text, f.fill_text)
