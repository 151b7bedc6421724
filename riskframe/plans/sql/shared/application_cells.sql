-- One row per applicant and application column, with the value as text and as a number.
SELECT id, column_name, cell.is_text, cell.text, CASE WHEN NOT cell.is_text THEN cell.number END AS number
FROM (
    UNPIVOT (
        SELECT sk_id_curr AS id,
            {'is_text': typeof(COLUMNS(*)) = 'VARCHAR', 'text': COLUMNS(*)::VARCHAR,
             'number': try_cast(COLUMNS(*) AS DOUBLE)}
        FROM application_train
    ) ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE cell
)
