-- uses: digest_order, stratified_holdout_split
WITH classes AS (
    SELECT target, count(*) AS held, (sum(count(*)) OVER ())::BIGINT AS total, least(1000, total) AS drawn
    FROM stratified_holdout_split
    WHERE split_name = 'holdout'
    GROUP BY target
), quotas AS (
    SELECT target, drawn * held // total
        + (row_number() OVER (ORDER BY drawn * held % total DESC, target)
           <= drawn - sum(drawn * held // total) OVER ())::INTEGER AS places
    FROM classes
)
SELECT sk_id_curr, target FROM digest_order JOIN quotas USING (target) WHERE place <= places
