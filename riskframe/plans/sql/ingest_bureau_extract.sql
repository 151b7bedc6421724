WITH split AS (
    SELECT line_id, raw_line,
        list_transform(
            regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        ) AS f
    FROM bureau_extract
), judged AS (
    SELECT line_id, f,
        CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
             WHEN starts_with(raw_line, 'SK_ID_CURR,') THEN 'header'
             WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){11}') THEN 'bad_shape'
             WHEN len(list_filter([f[1], f[2]], lambda x: x IS NOT NULL
                        AND NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL)))
                + len(list_filter([f[4], f[6], f[10]], lambda x: x IS NOT NULL
                        AND NOT (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL)))
                + len(list_filter([f[5], f[7], f[8], f[9]], lambda x: x IS NOT NULL
                        AND NOT (regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?')
                                 AND coalesce(isfinite(try_cast(x AS DOUBLE)), false)))) > 0 THEN 'bad_number'
             WHEN f[1] IS NULL OR f[2] IS NULL THEN 'missing_id'
             ELSE 'accepted' END AS line_status
    FROM split
)
SELECT line_id, line_status, v[1]::BIGINT AS sk_id_curr, v[2]::BIGINT AS sk_id_bureau, v[3] AS credit_active,
    v[4]::INTEGER AS days_credit, v[5]::DOUBLE AS days_credit_enddate, v[6]::INTEGER AS credit_day_overdue,
    v[7]::DOUBLE AS amt_credit_sum, v[8]::DOUBLE AS amt_credit_sum_debt, v[9]::DOUBLE AS amt_credit_sum_overdue,
    v[10]::INTEGER AS cnt_credit_prolong, v[11] AS credit_type
FROM (SELECT *, CASE WHEN line_status = 'accepted' THEN f END AS v FROM judged)
