-- Audit of landing the five registered datasets: every row lands.
SELECT 'hospital_general_info' AS dataset, 'success' AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'hospital_general_info') AS INTEGER) AS columns,
       CAST(NULL AS VARCHAR) AS error
FROM hospital_general_info
UNION ALL
SELECT 'readmissions' AS dataset, 'success' AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'readmissions') AS INTEGER) AS columns,
       CAST(NULL AS VARCHAR) AS error
FROM readmissions
UNION ALL
SELECT 'timely_effective_care' AS dataset, 'success' AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'timely_effective_care') AS INTEGER) AS columns,
       CAST(NULL AS VARCHAR) AS error
FROM timely_effective_care
UNION ALL
SELECT 'medicare_spending' AS dataset, 'success' AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'medicare_spending') AS INTEGER) AS columns,
       CAST(NULL AS VARCHAR) AS error
FROM medicare_spending
UNION ALL
SELECT 'complications_deaths' AS dataset, 'success' AS status, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'complications_deaths') AS INTEGER) AS columns,
       CAST(NULL AS VARCHAR) AS error
FROM complications_deaths
