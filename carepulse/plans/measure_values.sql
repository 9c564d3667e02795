, latest AS (
  SELECT measure_id, max(end_day) AS end_day FROM current_rows WHERE measure_id <> 'EDV' GROUP BY measure_id
),
all_values AS (
  SELECT facility_id, 'timely' AS kind, measure_id AS measure, score_numeric AS value
  FROM current_rows SEMI JOIN latest USING (measure_id, end_day)
  UNION ALL
  SELECT facility_id, CASE WHEN starts_with(measure_id, 'MORT_') THEN 'mortality' ELSE 'safety' END, measure_id,
         CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END
  FROM complications_deaths
  UNION ALL
  SELECT facility_id, 'readmission', measure_name,
         CASE WHEN regexp_full_match(excess_readmission_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(excess_readmission_ratio AS DOUBLE) END
  FROM readmissions
),
listed AS (
  SELECT DISTINCT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id
  FROM hospital_general_info WHERE facility_id IS NOT NULL
),
hospital_values AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         kind, measure, sum(round(value * 1e6)::HUGEINT)::DOUBLE / count(*) / 1e6 AS value
  FROM all_values
  WHERE value IS NOT NULL
  GROUP BY ALL
  HAVING facility_id IN (SELECT facility_id FROM listed)
)
