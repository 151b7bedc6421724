-- Each applicant's place within its class when ordered by the seeded digest of its id.
SELECT sk_id_curr, target,
    row_number() OVER (PARTITION BY target ORDER BY md5(sk_id_curr || ':42'), sk_id_curr) AS place,
    count(*) OVER (PARTITION BY target) AS class_size
FROM application_train
