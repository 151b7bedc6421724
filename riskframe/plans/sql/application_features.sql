-- uses: engineered_rows
SELECT id AS sk_id_curr, * EXCLUDE (source, id) FROM engineered_rows WHERE source = 'application'
