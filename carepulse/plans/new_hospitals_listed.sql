, fresh AS (
  SELECT * FROM update_rows
  WHERE facility_id IS NOT NULL AND facility_id NOT IN (SELECT facility_id FROM base_rows WHERE facility_id IS NOT NULL)
)
SELECT facility_id, release_ts AS first_release_ts, hospital_name, state, releases
FROM (
  SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY release_ts, hospital_name NULLS LAST, state NULLS LAST) AS rn,
         CAST(count(DISTINCT release_ts) OVER (PARTITION BY facility_id) AS BIGINT) AS releases
  FROM fresh
) r
WHERE rn = 1
