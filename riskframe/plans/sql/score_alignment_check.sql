-- uses: labelled_cases
WITH others AS (SELECT DISTINCT model_name FROM model_scores WHERE model_name <> 'champion'),
paired AS (
    SELECT model_name, own.target AS own, champions.target AS theirs
    FROM labelled_cases own
    FULL JOIN (
        SELECT others.model_name, sk_id_curr, target FROM others, labelled_cases c WHERE c.model_name = 'champion'
    ) champions USING (model_name, sk_id_curr)
)
SELECT model_name, count(*) FILTER (own = theirs) AS matching_count,
    count(*) FILTER (own <> theirs) AS conflicting_count,
    count(own) FILTER (theirs IS NULL) AS only_model_count, count(theirs) FILTER (own IS NULL) AS only_champion_count,
    conflicting_count + only_model_count + only_champion_count = 0 AS aligned
FROM others LEFT JOIN paired USING (model_name)
GROUP BY model_name
