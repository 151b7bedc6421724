-- One row per distinct form and feature that it has, derives or finds in the applicant's bureau history.
-- uses: engineered_rows, bureau_features
WITH forms AS (
    SELECT e.* EXCLUDE (source), f.* EXCLUDE (event_id, sk_id_curr, submitted_at, received_at, remarks),
        b.* EXCLUDE (sk_id_curr)
    FROM (SELECT DISTINCT * FROM application_feed) f
    JOIN engineered_rows e ON e.source = 'form' AND e.id = f.event_id
    LEFT JOIN bureau_features b USING (sk_id_curr)
)
SELECT id, feature, cell.text, CASE WHEN isfinite(cell.number) THEN cell.number END AS number
FROM (
    UNPIVOT (
        SELECT id, {'text': COLUMNS(* EXCLUDE (id))::VARCHAR, 'number': try_cast(COLUMNS(* EXCLUDE (id)) AS DOUBLE)}
        FROM forms
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE cell
)
