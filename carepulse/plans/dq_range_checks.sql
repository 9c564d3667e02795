-- Range checks of the three processed tables.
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
SELECT *, CASE WHEN out_of_range > 0 THEN 'WARN' ELSE 'PASS' END AS status
FROM (
SELECT 'hospital_master' AS dataset, 'star_rating' AS column_name, CAST(1 AS DOUBLE) AS lower_bound, CAST(5 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE star_rating IS NOT NULL AND (star_rating < 1 OR star_rating > 5)) AS BIGINT) AS out_of_range, CAST(min(star_rating) AS DOUBLE) AS min_value, CAST(max(star_rating) AS DOUBLE) AS max_value FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'avg_excess_readmission_ratio' AS column_name, CAST(0.5 AS DOUBLE) AS lower_bound, CAST(2.0 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE avg_excess_readmission_ratio IS NOT NULL AND (avg_excess_readmission_ratio < 0.5 OR avg_excess_readmission_ratio > 2.0)) AS BIGINT) AS out_of_range, CAST(min(avg_excess_readmission_ratio) AS DOUBLE) AS min_value, CAST(max(avg_excess_readmission_ratio) AS DOUBLE) AS max_value FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'mspb_score' AS column_name, CAST(0.5 AS DOUBLE) AS lower_bound, CAST(2.0 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE mspb_score IS NOT NULL AND (mspb_score < 0.5 OR mspb_score > 2.0)) AS BIGINT) AS out_of_range, CAST(min(mspb_score) AS DOUBLE) AS min_value, CAST(max(mspb_score) AS DOUBLE) AS max_value FROM master
UNION ALL
SELECT 'hospital_master' AS dataset, 'readmission_rate' AS column_name, CAST(0 AS DOUBLE) AS lower_bound, CAST(1 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE readmission_rate IS NOT NULL AND (readmission_rate < 0 OR readmission_rate > 1)) AS BIGINT) AS out_of_range, CAST(min(readmission_rate) AS DOUBLE) AS min_value, CAST(max(readmission_rate) AS DOUBLE) AS max_value FROM master
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'excess_readmission_ratio' AS column_name, CAST(0.3 AS DOUBLE) AS lower_bound, CAST(3.0 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE excess_readmission_ratio IS NOT NULL AND (excess_readmission_ratio < 0.3 OR excess_readmission_ratio > 3.0)) AS BIGINT) AS out_of_range, CAST(min(excess_readmission_ratio) AS DOUBLE) AS min_value, CAST(max(excess_readmission_ratio) AS DOUBLE) AS max_value FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'predicted_readmission_rate' AS column_name, CAST(0 AS DOUBLE) AS lower_bound, CAST(50 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE predicted_readmission_rate IS NOT NULL AND (predicted_readmission_rate < 0 OR predicted_readmission_rate > 50)) AS BIGINT) AS out_of_range, CAST(min(predicted_readmission_rate) AS DOUBLE) AS min_value, CAST(max(predicted_readmission_rate) AS DOUBLE) AS max_value FROM detail
UNION ALL
SELECT 'readmissions_detail' AS dataset, 'expected_readmission_rate' AS column_name, CAST(0 AS DOUBLE) AS lower_bound, CAST(50 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE expected_readmission_rate IS NOT NULL AND (expected_readmission_rate < 0 OR expected_readmission_rate > 50)) AS BIGINT) AS out_of_range, CAST(min(expected_readmission_rate) AS DOUBLE) AS min_value, CAST(max(expected_readmission_rate) AS DOUBLE) AS max_value FROM detail
UNION ALL
SELECT 'state_summary' AS dataset, 'avg_star_rating' AS column_name, CAST(1 AS DOUBLE) AS lower_bound, CAST(5 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE avg_star_rating IS NOT NULL AND (avg_star_rating < 1 OR avg_star_rating > 5)) AS BIGINT) AS out_of_range, CAST(min(avg_star_rating) AS DOUBLE) AS min_value, CAST(max(avg_star_rating) AS DOUBLE) AS max_value FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'pct_penalized' AS column_name, CAST(0 AS DOUBLE) AS lower_bound, CAST(1 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE pct_penalized IS NOT NULL AND (pct_penalized < 0 OR pct_penalized > 1)) AS BIGINT) AS out_of_range, CAST(min(pct_penalized) AS DOUBLE) AS min_value, CAST(max(pct_penalized) AS DOUBLE) AS max_value FROM state_summary_rows
UNION ALL
SELECT 'state_summary' AS dataset, 'avg_mspb_score' AS column_name, CAST(0.5 AS DOUBLE) AS lower_bound, CAST(2.0 AS DOUBLE) AS upper_bound, CAST(count(*) FILTER (WHERE avg_mspb_score IS NOT NULL AND (avg_mspb_score < 0.5 OR avg_mspb_score > 2.0)) AS BIGINT) AS out_of_range, CAST(min(avg_mspb_score) AS DOUBLE) AS min_value, CAST(max(avg_mspb_score) AS DOUBLE) AS max_value FROM state_summary_rows
) checks
