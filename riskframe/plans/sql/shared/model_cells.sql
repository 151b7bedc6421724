-- The cells of the application-only feature set, with the side of the split that each lies on.
-- uses: feature_cells, clean_applications, stratified_holdout_split
SELECT c.*, s.split_name
FROM feature_cells c JOIN stratified_holdout_split s ON s.sk_id_curr = c.id
WHERE origin = 'engineered' OR feature IN (SELECT column_name FROM clean_applications WHERE decision = 'kept')
