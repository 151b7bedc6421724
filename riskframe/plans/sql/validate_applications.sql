WITH names AS (SELECT column_name FROM (DESCRIBE application_train)),
rules(rule_name, observed, low, high, strict_only) AS (
    SELECT 'target_present', count(*)::DOUBLE, 1::DOUBLE, 1::DOUBLE, false FROM names WHERE column_name = 'target'
    UNION ALL SELECT 'unique_id', count(*) - count(DISTINCT sk_id_curr), 0, 0, false FROM application_train
    UNION ALL SELECT 'binary_target', count(*), 0, 0, false FROM application_train WHERE target NOT IN (0, 1)
    UNION ALL SELECT 'default_rate', avg(target), 0.07, 0.10, false FROM application_train
    UNION ALL SELECT 'row_count', count(*), 300000, 315000, true FROM application_train
    UNION ALL SELECT 'column_count', count(*), 115, 130, true FROM names
)
SELECT rule_name, observed, coalesce(observed BETWEEN low AND high, false) AS passed, strict_only FROM rules
