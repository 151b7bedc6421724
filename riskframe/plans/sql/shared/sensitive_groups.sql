-- One row per champion case and sensitive attribute whose group is compared.
-- uses: champion_cases
SELECT attribute, group_value, scored_at, score, target
FROM champion_cases
UNPIVOT (group_value FOR attribute IN (code_gender, name_education_type, organization_type))
WHERE attribute <> 'code_gender' OR group_value IN ('F', 'M')
