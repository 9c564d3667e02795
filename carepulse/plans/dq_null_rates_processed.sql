-- Null rate of every column of the three processed tables.
,
state_summary_rows AS (
SELECT state,
       CAST(count(*) AS BIGINT) AS hospital_count,
       round_even(sum(round(star_rating * 1e8)::BIGINT)::DOUBLE / count(star_rating) / 1e8, 2) AS avg_star_rating,
       median(star_rating) AS median_star_rating,
       avg(CAST(is_penalized AS DOUBLE)) AS pct_penalized,
       avg(readmission_rate) AS avg_readmission_rate,
       round_even(sum(round(mspb_score * 1e8)::BIGINT)::DOUBLE / count(mspb_score) / 1e8, 4) AS avg_mspb_score,
       coalesce(sum(total_discharges), 0.0) AS total_discharges,
       round_even(count(*) FILTER (WHERE ownership_category = 'Non-Profit') / count(*), 4) AS pct_nonprofit,
       round_even(count(*) FILTER (WHERE ownership_category = 'For-Profit') / count(*), 4) AS pct_forprofit,
       round_even(count(*) FILTER (WHERE ownership_category = 'Government') / count(*), 4) AS pct_government,
       any_value(hhs_region) AS hhs_region
FROM master
WHERE state IS NOT NULL
GROUP BY state
)
SELECT dataset, column_name, column_position, null_rate,
       CASE WHEN null_rate > 0.30 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
SELECT 'hospital_master' AS dataset, 'facility_id' AS column_name, 1 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE facility_id IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'hospital_name' AS column_name, 2 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hospital_name IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'address' AS column_name, 3 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE address IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'city' AS column_name, 4 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE city IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'state' AS column_name, 5 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE state IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'zip_code' AS column_name, 6 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE zip_code IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'county_name' AS column_name, 7 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE county_name IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'phone_number' AS column_name, 8 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE phone_number IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'hospital_type' AS column_name, 9 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hospital_type IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'hospital_ownership' AS column_name, 10 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hospital_ownership IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'ownership_category' AS column_name, 11 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE ownership_category IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'hhs_region' AS column_name, 12 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hhs_region IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'has_emergency' AS column_name, 13 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE has_emergency IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'star_rating' AS column_name, 14 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE star_rating IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'avg_excess_readmission_ratio' AS column_name, 15 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE avg_excess_readmission_ratio IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'max_excess_readmission_ratio' AS column_name, 16 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE max_excess_readmission_ratio IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'total_discharges' AS column_name, 17 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE total_discharges IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'total_readmissions' AS column_name, 18 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE total_readmissions IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'diagnosis_groups_reported' AS column_name, 19 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE diagnosis_groups_reported IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'is_penalized' AS column_name, 20 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE is_penalized IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'mspb_score' AS column_name, 21 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE mspb_score IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'above_national_median' AS column_name, 22 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE above_national_median IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'readmission_rate' AS column_name, 23 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE readmission_rate IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'quality_tier' AS column_name, 24 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE quality_tier IS NULL) / count(*) END AS null_rate FROM master
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'facility_id' AS column_name, 1 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE facility_id IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'facility_name' AS column_name, 2 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE facility_name IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'state' AS column_name, 3 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE state IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'measure_name' AS column_name, 4 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE measure_name IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'number_of_discharges' AS column_name, 5 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE number_of_discharges IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'footnote' AS column_name, 6 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE footnote IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'excess_readmission_ratio' AS column_name, 7 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE excess_readmission_ratio IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'predicted_readmission_rate' AS column_name, 8 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE predicted_readmission_rate IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'expected_readmission_rate' AS column_name, 9 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE expected_readmission_rate IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'number_of_readmissions' AS column_name, 10 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE number_of_readmissions IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'start_date' AS column_name, 11 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE start_date IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'end_date' AS column_name, 12 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE end_date IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'has_excess_readmissions' AS column_name, 13 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE has_excess_readmissions IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'is_penalized' AS column_name, 14 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE is_penalized IS NULL) / count(*) END AS null_rate FROM detail
UNION ALL
SELECT 'state_summary' AS dataset, 'state' AS column_name, 1 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE state IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'hospital_count' AS column_name, 2 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hospital_count IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'avg_star_rating' AS column_name, 3 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE avg_star_rating IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'median_star_rating' AS column_name, 4 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE median_star_rating IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'pct_penalized' AS column_name, 5 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pct_penalized IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'avg_readmission_rate' AS column_name, 6 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE avg_readmission_rate IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'avg_mspb_score' AS column_name, 7 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE avg_mspb_score IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'total_discharges' AS column_name, 8 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE total_discharges IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'pct_nonprofit' AS column_name, 9 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pct_nonprofit IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'pct_forprofit' AS column_name, 10 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pct_forprofit IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'pct_government' AS column_name, 11 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE pct_government IS NULL) / count(*) END AS null_rate FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'hhs_region' AS column_name, 12 AS column_position, CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE hhs_region IS NULL) / count(*) END AS null_rate FROM state_summary_rows
) rates
