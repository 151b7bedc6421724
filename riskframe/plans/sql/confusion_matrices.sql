-- uses: labelled_cases
SELECT model_name, 0.5::DOUBLE AS threshold, actual_class, predicted_class,
    count(*) FILTER (target = actual_class AND (score >= 0.5)::INTEGER = predicted_class) AS case_count,
    case_count / nullif(count(*) FILTER (target = actual_class), 0) AS share_of_class
FROM labelled_cases, (VALUES (0), (1)) actual(actual_class), (VALUES (0), (1)) predicted(predicted_class)
GROUP BY model_name, actual_class, predicted_class
