, worse AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         CAST(count(DISTINCT measure_id) AS BIGINT) AS worse_mortality_measures
  FROM complications_deaths
  WHERE starts_with(measure_id, 'MORT_') AND compared_to_national = 'Worse Than the National Rate'
  GROUP BY 1
)
SELECT m.facility_id, m.hospital_name, m.state, w.worse_mortality_measures, m.avg_excess_readmission_ratio
FROM master m JOIN worse w ON m.facility_id = w.facility_id
WHERE m.is_penalized
