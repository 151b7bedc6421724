-- uses: model_cells, feature_cells
WITH groups AS (
    SELECT * FROM (
        SELECT sk_id_curr AS id, if(code_gender IN ('F', 'M'), code_gender, NULL) AS code_gender,
            name_education_type, organization_type
        FROM application_train
    ) UNPIVOT INCLUDE NULLS (grp FOR attribute IN (code_gender, name_education_type, organization_type))
), pairs AS (
    SELECT attribute, feature, is_text, grp, text, number,
        grp IS NOT NULL AND if(is_text, text IS NOT NULL, number IS NOT NULL) AS known
    FROM (FROM model_cells UNION ALL BY NAME FROM feature_cells WHERE origin = 'bureau') JOIN groups USING (id)
    WHERE feature != attribute
), placed AS (
    SELECT *, avg(number) OVER (PARTITION BY attribute, feature, known) AS center,
        avg(number) OVER (PARTITION BY attribute, feature, known, grp) AS group_center,
        count(*) OVER (PARTITION BY attribute, feature, known, grp, text)
            / count(*) OVER (PARTITION BY attribute, feature, known, grp)
            / count(*) OVER (PARTITION BY attribute, feature, known, text) AS inertia
    FROM pairs
), measured AS (
    SELECT attribute, feature, is_text, count(*) FILTER (known) AS applicant_count,
        least(count(DISTINCT grp) FILTER (known),
              if(is_text, count(DISTINCT text) FILTER (known), count(DISTINCT number) FILTER (known))) - 1 AS freedom,
        CASE WHEN freedom < 1 THEN NULL
             WHEN is_text THEN sqrt(greatest(sum(inertia) FILTER (known) - 1, 0) / freedom)
             ELSE sqrt(sum((group_center - center) ^ 2) FILTER (known) / sum((number - center) ^ 2) FILTER (known))
        END AS strength
    FROM placed GROUP BY 1, 2, 3
)
SELECT attribute, feature, if(is_text, 'cramers_v', 'correlation_ratio') AS measure, applicant_count,
    if(strength < 0.0001, 0, strength) AS association
FROM measured
