SELECT facility_id, approx_rows, approx_rows * 1e0 / (SELECT count(*) FROM timely_effective_care) AS share
FROM (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         CAST(count(*) AS BIGINT) AS approx_rows
  FROM timely_effective_care
  GROUP BY 1
) c
WHERE approx_rows * 1e0 / (SELECT count(*) FROM timely_effective_care) >= 0.02
