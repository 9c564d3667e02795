WITH listing AS (
  SELECT DISTINCT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id
  FROM hospital_general_info
),
child AS (
  SELECT 'readmissions' AS dataset, facility_id FROM readmissions
  UNION ALL SELECT 'timely_effective_care', facility_id FROM timely_effective_care
  UNION ALL SELECT 'medicare_spending', facility_id FROM medicare_spending
  UNION ALL SELECT 'complications_deaths', facility_id FROM complications_deaths
),
padded AS (
  SELECT dataset, CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id
  FROM child
)
SELECT dataset, facility_id, CAST(count(*) AS BIGINT) AS child_rows
FROM padded
WHERE facility_id IS NOT NULL
  AND facility_id NOT IN (SELECT facility_id FROM listing WHERE facility_id IS NOT NULL)
GROUP BY dataset, facility_id
