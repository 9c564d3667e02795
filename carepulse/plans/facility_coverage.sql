WITH ids AS (
  SELECT 'h' AS src, facility_id FROM hospital_general_info
  UNION ALL SELECT 'r', facility_id FROM readmissions
  UNION ALL SELECT 's', facility_id FROM medicare_spending
  UNION ALL SELECT 't', facility_id FROM timely_effective_care
  UNION ALL SELECT 'c', facility_id FROM complications_deaths
),
padded AS (
  SELECT DISTINCT src, CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id
  FROM ids
  WHERE facility_id IS NOT NULL
)
SELECT facility_id,
       bool_or(src = 'h') AS in_hospitals,
       bool_or(src = 'r') AS in_readmissions,
       bool_or(src = 's') AS in_spending,
       bool_or(src = 't') AS in_timely,
       bool_or(src = 'c') AS in_complications,
       CAST(count(DISTINCT src) AS INTEGER) AS datasets
FROM padded
GROUP BY facility_id
