SELECT 'hospital_master' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM hospital_general_info
UNION ALL
SELECT 'readmissions_detail', CAST(count(*) AS BIGINT) FROM readmissions
UNION ALL
SELECT 'timely_effective_care', CAST(count(*) AS BIGINT) FROM timely_effective_care
UNION ALL
SELECT 'state_summary', CAST(count(DISTINCT state) AS BIGINT) FROM hospital_general_info
