WITH rows AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         source_line,
         CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END AS s
  FROM medicare_spending
),
firsts AS (
  SELECT facility_id, s AS first_score
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY source_line) AS rn FROM rows) r
  WHERE rn = 1
),
grouped AS (
  SELECT facility_id, CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT s) AS BIGINT) AS distinct_scores,
         count(s) AS scored
  FROM rows
  WHERE facility_id IS NOT NULL
  GROUP BY facility_id
  HAVING count(*) > 1
)
SELECT g.facility_id, g.listings, f.first_score, g.distinct_scores,
       (g.distinct_scores > 1 OR (f.first_score IS NULL AND g.scored > 0)) AS conflicting
FROM grouped g JOIN firsts f ON g.facility_id = f.facility_id
