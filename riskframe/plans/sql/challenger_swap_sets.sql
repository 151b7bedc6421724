-- uses: labelled_cases
WITH shared AS (
    SELECT b.model_name AS challenger, a.target, (count(*) OVER (PARTITION BY b.model_name) * 15 + 99) // 100 AS places,
        row_number() OVER (PARTITION BY b.model_name ORDER BY a.score DESC, sk_id_curr) <= places AS by_champion,
        row_number() OVER (PARTITION BY b.model_name ORDER BY b.score DESC, sk_id_curr) <= places AS by_challenger
    FROM labelled_cases a JOIN labelled_cases b USING (sk_id_curr, target)
    WHERE a.model_name = 'champion' AND b.model_name <> 'champion'
), kinds(reviewed_by, first_does, second_does) AS (
    VALUES ('both', true, true), ('champion_only', true, false), ('challenger_only', false, true), ('neither', false, false)
)
SELECT challenger, reviewed_by,
    count(*) FILTER (by_champion = first_does AND by_challenger = second_does) AS applicant_count,
    count(*) FILTER (by_champion = first_does AND by_challenger = second_does AND target = 1) AS default_count,
    default_count / nullif(applicant_count, 0) AS default_rate
FROM shared, kinds
GROUP BY challenger, reviewed_by
