-- One row per applicant and raw, engineered or bureau feature, with only finite numbers.
-- uses: application_cells, champion_feature_table
SELECT id, column_name AS feature, 'raw' AS origin, is_text, text,
    CASE WHEN isfinite(number) THEN number END AS number
FROM application_cells
WHERE column_name NOT IN ('sk_id_curr', 'target')
UNION ALL
SELECT id, feature, if(feature LIKE 'bureau%', 'bureau', 'engineered'), false, NULL, number
FROM (SELECT sk_id_curr AS id, COLUMNS(* EXCLUDE (sk_id_curr, target))::DOUBLE FROM champion_feature_table)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(* EXCLUDE (id))))
