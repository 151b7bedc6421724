-- The stored trees' decision on each application, each form alone, and each form with its bureau history.
-- uses: feature_cells, form_cells
WITH RECURSIVE cells AS (
    SELECT 'application' AS subject, id, feature, text, number FROM feature_cells
    UNION ALL SELECT 'form', * FROM form_cells WHERE feature NOT LIKE 'bureau%'
    UNION ALL SELECT 'form with history', * FROM form_cells
), filled AS MATERIALIZED (
    SELECT s.subject, s.id, f.feature, coalesce(c.text, f.fill_text) AS text,
        coalesce(c.number, if(f.feature LIKE 'bureau%', 0, f.fill_number)) AS number
    FROM (SELECT DISTINCT subject, id FROM cells) s
    CROSS JOIN model_features f
    LEFT JOIN cells c ON c.subject = s.subject AND c.id = s.id AND c.feature = f.feature
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, (generate_subscripts(nodes, 1) - 1)::INTEGER AS node, unnest(nodes, recursive := true)
    FROM model_trees
), walk AS (
    SELECT subject, id, tree_id, 0 AS node FROM (SELECT DISTINCT subject, id FROM filled), model_trees
    UNION ALL
    SELECT w.subject, w.id, w.tree_id,
        if(if(n.category IS NULL, v.number, (v.text = n.category)::DOUBLE) <= n.threshold, n.left_node, n.right_node)
    FROM walk w
    JOIN tree_nodes n USING (tree_id, node)
    JOIN filled v ON v.subject = w.subject AND v.id = w.id AND v.feature = n.feature
)
SELECT subject, id, 1 / (1 + exp(-sum(leaf_value))) AS default_probability,
    (default_probability >= 0.66)::INTEGER AS predicted_class,
    CASE WHEN default_probability < 0.30 THEN 'Low Risk'
         WHEN default_probability < 0.59 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_tier,
    CASE WHEN default_probability >= 0.66 THEN 'Route to manual review (high risk tier)'
         WHEN default_probability >= 0.59 THEN 'Analyst review recommended due to high risk tier'
         ELSE 'Standard processing queue; no automated approval decision' END AS review_recommendation
FROM walk JOIN tree_nodes USING (tree_id, node)
GROUP BY subject, id
