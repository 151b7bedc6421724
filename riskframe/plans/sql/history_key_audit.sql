WITH history(table_name, key, whole_row) AS (
    SELECT 'bureau', sk_id_curr, t::VARCHAR FROM bureau t
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, t::VARCHAR FROM bureau_balance t
    UNION ALL SELECT 'previous_application', sk_id_curr, t::VARCHAR FROM previous_application t
    UNION ALL SELECT 'installments_payments', sk_id_curr, t::VARCHAR FROM installments_payments t
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, t::VARCHAR FROM pos_cash_balance t
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, t::VARCHAR FROM credit_card_balance t
), parents(of_balances, parent_key) AS (
    SELECT false, sk_id_curr FROM application_train
    UNION SELECT true, sk_id_bureau FROM bureau WHERE sk_id_bureau IS NOT NULL
)
SELECT table_name, count(*) AS row_count, count(*) - count(key) AS null_key_rows,
    count(key) - count(parent_key) AS orphan_rows, count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(DISTINCT key) AS key_count, max(key_rows) AS max_rows_per_key,
    (SELECT count(*) FROM parents p WHERE p.of_balances = (table_name = 'bureau_balance'))
        - count(DISTINCT parent_key) AS parents_without_rows
FROM (SELECT *, count(key) OVER (PARTITION BY table_name, key) AS key_rows FROM history)
LEFT JOIN parents ON parent_key = key AND of_balances = (table_name = 'bureau_balance')
GROUP BY table_name
