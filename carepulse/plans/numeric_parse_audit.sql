-- Texts of numeric raw columns that do not parse as numbers, and nulls.
SELECT table_name, column_name, raw_text, CAST(count(*) AS BIGINT) AS rows
FROM (
SELECT 'hospital_general_info' AS table_name, 'hospital_overall_rating' AS column_name, hospital_overall_rating AS raw_text FROM hospital_general_info
UNION ALL
SELECT 'readmissions' AS table_name, 'number_of_discharges' AS column_name, number_of_discharges AS raw_text FROM readmissions
UNION ALL
SELECT 'readmissions' AS table_name, 'excess_readmission_ratio' AS column_name, excess_readmission_ratio AS raw_text FROM readmissions
UNION ALL
SELECT 'readmissions' AS table_name, 'predicted_readmission_rate' AS column_name, predicted_readmission_rate AS raw_text FROM readmissions
UNION ALL
SELECT 'readmissions' AS table_name, 'expected_readmission_rate' AS column_name, expected_readmission_rate AS raw_text FROM readmissions
UNION ALL
SELECT 'readmissions' AS table_name, 'number_of_readmissions' AS column_name, number_of_readmissions AS raw_text FROM readmissions
UNION ALL
SELECT 'timely_effective_care' AS table_name, 'score' AS column_name, score AS raw_text FROM timely_effective_care
UNION ALL
SELECT 'timely_effective_care' AS table_name, 'sample' AS column_name, sample AS raw_text FROM timely_effective_care
UNION ALL
SELECT 'medicare_spending' AS table_name, 'score' AS column_name, score AS raw_text FROM medicare_spending
UNION ALL
SELECT 'complications_deaths' AS table_name, 'denominator' AS column_name, denominator AS raw_text FROM complications_deaths
UNION ALL
SELECT 'complications_deaths' AS table_name, 'score' AS column_name, score AS raw_text FROM complications_deaths
UNION ALL
SELECT 'complications_deaths' AS table_name, 'lower_estimate' AS column_name, lower_estimate AS raw_text FROM complications_deaths
UNION ALL
SELECT 'complications_deaths' AS table_name, 'higher_estimate' AS column_name, higher_estimate AS raw_text FROM complications_deaths
) cells
WHERE raw_text IS NULL OR NOT regexp_full_match(raw_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY table_name, column_name, raw_text
