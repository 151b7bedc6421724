-- The engineered features of applications and of distinct forms, told apart by `source`.
WITH sources AS (
    SELECT 'application' AS source, sk_id_curr AS id, * FROM application_train
    UNION ALL BY NAME
    SELECT DISTINCT 'form' AS source, event_id AS id, * FROM application_feed
), clean AS (
    SELECT source, id, days_birth::DOUBLE AS born, nullif(days_employed, 365243)::DOUBLE AS employed,
        CASE WHEN isfinite(amt_income_total) THEN amt_income_total END AS income,
        CASE WHEN isfinite(amt_credit) THEN amt_credit END AS credit,
        CASE WHEN isfinite(amt_annuity) THEN amt_annuity END AS annuity,
        CASE WHEN isfinite(amt_goods_price) THEN amt_goods_price END AS goods,
        CASE WHEN isfinite(cnt_fam_members) THEN cnt_fam_members END AS members,
        list_filter([ext_source_1, ext_source_2, ext_source_3], lambda x: isfinite(x)) AS ratings,
        list_filter([ext_source_1, ext_source_2], lambda x: isfinite(x)) AS first_two
    FROM sources
), derived AS (
    SELECT source, id,
        credit / nullif(income, 0) AS credit_income_ratio,
        annuity / nullif(income, 0) AS annuity_income_ratio,
        goods / nullif(credit, 0) AS goods_credit_ratio,
        annuity / nullif(credit, 0) AS credit_term_ratio,
        income / nullif(members, 0) AS income_per_family_member,
        abs(born) / 365.25 AS age_years,
        employed AS days_employed_clean,
        abs(employed) / 365.25 AS employment_years,
        list_sum(ratings) / len(ratings) AS ext_source_mean,
        list_min(ratings) AS ext_source_min,
        list_max(ratings) AS ext_source_max,
        list_product(first_two) AS ext_source_product,
        credit / nullif(income * (annuity / nullif(credit, 0)), 0) AS credit_to_income_term
    FROM clean
)
SELECT source, id, CASE WHEN isfinite(COLUMNS(* EXCLUDE (source, id))) THEN COLUMNS(* EXCLUDE (source, id)) END
FROM derived
