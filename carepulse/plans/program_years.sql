-- Readmission rows of every program year, written for DuckDB: the history
-- extract with its fiscal year and the current extract as fiscal year 2025.
WITH
program_rows AS (
  SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year,
         CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         measure_name,
         CASE WHEN regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(excess_readmission_ratio AS DOUBLE) END AS excess_readmission_ratio
  FROM readmissions_history
  UNION ALL
  SELECT 2025,
         CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END,
         measure_name,
         CASE WHEN regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(excess_readmission_ratio AS DOUBLE) END
  FROM readmissions
),
facility_years AS (
  SELECT facility_id, fiscal_year, coalesce(bool_or(excess_readmission_ratio > 1.0), false) AS penalized
  FROM program_rows
  WHERE facility_id IS NOT NULL AND fiscal_year IS NOT NULL
  GROUP BY facility_id, fiscal_year
)
