SELECT target, n AS applicant_count, n / sum(n) OVER () AS share,
    sum(n) OVER () / (count(*) OVER () * n) AS balanced_weight,
    sum(if(target = 0, n, 0)) OVER () / nullif(sum(if(target = 1, n, 0)) OVER (), 0) AS scale_pos_weight
FROM (SELECT target, count(*) AS n FROM application_train GROUP BY target)
