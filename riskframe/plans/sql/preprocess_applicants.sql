-- uses: model_cells, fit_numeric_preprocessing, fit_category_encoding
SELECT id AS sk_id_curr, feature, NULL::INTEGER AS category_index, if(abs(scaled) < 1e-9, 0, scaled) AS input_value
FROM (
    SELECT id, feature, (coalesce(number, fill_value) - center) / spread AS scaled
    FROM model_cells JOIN fit_numeric_preprocessing USING (feature)
)
UNION ALL
SELECT c.id, c.feature, known.category_index, (known.category_index IS NOT NULL)::DOUBLE
FROM model_cells c
JOIN fit_category_encoding usual ON usual.feature = c.feature AND usual.is_fill
LEFT JOIN fit_category_encoding known ON known.feature = c.feature AND known.category = coalesce(c.text, usual.category)
