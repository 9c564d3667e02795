-- Repeated rows and repeated natural keys of every raw table.
SELECT 'hospital_general_info' AS table_name,
       CAST((SELECT count(*) FROM hospital_general_info) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM hospital_general_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_general_info) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM hospital_general_info GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'readmissions' AS table_name,
       CAST((SELECT count(*) FROM readmissions) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM readmissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readmissions) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM readmissions GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END, measure_name) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'readmissions_history' AS table_name,
       CAST((SELECT count(*) FROM readmissions_history) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM readmissions_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readmissions_history) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM readmissions_history GROUP BY fiscal_year, CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END, measure_name) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'timely_effective_care' AS table_name,
       CAST((SELECT count(*) FROM timely_effective_care) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM timely_effective_care) - (SELECT count(*) FROM (SELECT DISTINCT * FROM timely_effective_care) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM timely_effective_care GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END, measure_id, start_date, end_date) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'medicare_spending' AS table_name,
       CAST((SELECT count(*) FROM medicare_spending) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM medicare_spending) - (SELECT count(*) FROM (SELECT DISTINCT * FROM medicare_spending) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM medicare_spending GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'complications_deaths' AS table_name,
       CAST((SELECT count(*) FROM complications_deaths) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM complications_deaths) - (SELECT count(*) FROM (SELECT DISTINCT * FROM complications_deaths) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM complications_deaths GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END, measure_id) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'hospital_info_updates' AS table_name,
       CAST((SELECT count(*) FROM hospital_info_updates) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM hospital_info_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hospital_info_updates) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM hospital_info_updates GROUP BY CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END, release_ts) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
UNION ALL
SELECT 'api_pages' AS table_name,
       CAST((SELECT count(*) FROM api_pages) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM api_pages) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_pages) d) AS BIGINT) AS exact_repeats,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM api_pages GROUP BY dataset_id, page_offset) g WHERE n > 1), 0) AS BIGINT) AS key_repeat_rows
