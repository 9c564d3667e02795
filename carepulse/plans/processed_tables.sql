-- Processed hospital tables, written for DuckDB over the raw tables.
-- Used as the common prefix of the reference SQL of the dashboard queries:
-- hospitals (cleaned listing), detail (readmissions detail), spending_first
-- (first spending listing per facility) and master (hospital master).
WITH
hospitals AS (
  SELECT
    CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
    hospital_name, address, city, state, zip_code, county_name, phone_number,
    hospital_type, hospital_ownership,
    CASE hospital_ownership
      WHEN 'Government - Federal' THEN 'Government'
      WHEN 'Government - Hospital District or Authority' THEN 'Government'
      WHEN 'Government - Local' THEN 'Government'
      WHEN 'Government - State' THEN 'Government'
      WHEN 'Proprietary' THEN 'For-Profit'
      WHEN 'Voluntary non-profit - Church' THEN 'Non-Profit'
      WHEN 'Voluntary non-profit - Other' THEN 'Non-Profit'
      WHEN 'Voluntary non-profit - Private' THEN 'Non-Profit'
      WHEN 'Tribal' THEN 'Tribal'
      WHEN 'Physician' THEN 'Physician-Owned'
    END AS ownership_category,
    CASE
      WHEN state IN ('CT', 'ME', 'MA', 'NH', 'RI', 'VT') THEN 'Region 1'
      WHEN state IN ('NJ', 'NY', 'PR', 'VI') THEN 'Region 2'
      WHEN state IN ('DE', 'DC', 'MD', 'PA', 'VA', 'WV') THEN 'Region 3'
      WHEN state IN ('AL', 'FL', 'GA', 'KY', 'MS', 'NC', 'SC', 'TN') THEN 'Region 4'
      WHEN state IN ('IL', 'IN', 'MI', 'MN', 'OH', 'WI') THEN 'Region 5'
      WHEN state IN ('AR', 'LA', 'NM', 'OK', 'TX') THEN 'Region 6'
      WHEN state IN ('IA', 'KS', 'MO', 'NE') THEN 'Region 7'
      WHEN state IN ('CO', 'MT', 'ND', 'SD', 'UT', 'WY') THEN 'Region 8'
      WHEN state IN ('AZ', 'CA', 'HI', 'NV', 'GU', 'AS') THEN 'Region 9'
      WHEN state IN ('AK', 'ID', 'OR', 'WA') THEN 'Region 10'
    END AS hhs_region,
    coalesce(lower(emergency_services) = 'yes', false) AS has_emergency,
    CASE WHEN regexp_full_match(hospital_overall_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(hospital_overall_rating AS DOUBLE) END AS star_rating
  FROM hospital_general_info
),
readmission_rows AS (
  SELECT
    CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
    facility_name, state, measure_name,
    CASE WHEN regexp_full_match(number_of_discharges, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(number_of_discharges AS DOUBLE) END AS number_of_discharges,
    footnote,
    CASE WHEN regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(excess_readmission_ratio AS DOUBLE) END AS excess_readmission_ratio,
    CASE WHEN regexp_full_match(predicted_readmission_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(predicted_readmission_rate AS DOUBLE) END AS predicted_readmission_rate,
    CASE WHEN regexp_full_match(expected_readmission_rate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(expected_readmission_rate AS DOUBLE) END AS expected_readmission_rate,
    CASE WHEN regexp_full_match(number_of_readmissions, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(number_of_readmissions AS DOUBLE) END AS number_of_readmissions,
    start_date, end_date
  FROM readmissions
),
flagged_rows AS (
  SELECT *, coalesce(excess_readmission_ratio > 1.0, false) AS has_excess_readmissions
  FROM readmission_rows
),
detail AS (
  SELECT *, bool_or(has_excess_readmissions) OVER (PARTITION BY facility_id) AS is_penalized
  FROM flagged_rows
),
rollup AS (
  SELECT facility_id,
         avg(excess_readmission_ratio) AS avg_excess_readmission_ratio,
         max(excess_readmission_ratio) AS max_excess_readmission_ratio,
         coalesce(sum(number_of_discharges), 0.0) AS total_discharges,
         coalesce(sum(number_of_readmissions), 0.0) AS total_readmissions,
         CAST(count(*) AS BIGINT) AS diagnosis_groups_reported,
         bool_or(has_excess_readmissions) AS is_penalized
  FROM flagged_rows
  GROUP BY facility_id
),
spending_rows AS (
  SELECT
    CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
    source_line,
    CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(score AS DOUBLE) END AS mspb_score
  FROM medicare_spending
),
spending_first AS (
  SELECT facility_id, mspb_score, coalesce(mspb_score > 1.0, false) AS above_national_median
  FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY source_line) AS rn
    FROM spending_rows
  ) ranked
  WHERE rn = 1
),
master AS (
  SELECT h.*,
         r.avg_excess_readmission_ratio, r.max_excess_readmission_ratio,
         r.total_discharges, r.total_readmissions, r.diagnosis_groups_reported, r.is_penalized,
         s.mspb_score, s.above_national_median,
         CASE WHEN r.total_discharges <> 0
              THEN round_even(r.total_readmissions / r.total_discharges * 10000, 0) / 10000 END AS readmission_rate,
         CASE
           WHEN h.star_rating >= 0 AND h.star_rating <= 2 THEN 'Below Average'
           WHEN h.star_rating > 2 AND h.star_rating <= 3 THEN 'Average'
           WHEN h.star_rating > 3 AND h.star_rating <= 4 THEN 'Above Average'
           WHEN h.star_rating > 4 AND h.star_rating <= 5 THEN 'Excellent'
         END AS quality_tier
  FROM hospitals h
  LEFT JOIN rollup r ON h.facility_id = r.facility_id
  LEFT JOIN spending_first s ON h.facility_id = s.facility_id
)
