, api AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         count(*) AS api_records,
         list_distinct(list(CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END)) AS scores
  FROM records WHERE facility_id IS NOT NULL GROUP BY 1
),
extract_rows AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         count(*) AS extract_rows,
         list_distinct(list(CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END)) AS scores
  FROM medicare_spending WHERE facility_id IS NOT NULL GROUP BY 1
),
both_sides AS (
  SELECT coalesce(a.facility_id, e.facility_id) AS facility_id, coalesce(api_records, 0) AS api_records,
         coalesce(extract_rows, 0) AS extract_rows, coalesce(len(a.scores), 0) AS api_scores,
         coalesce(len(e.scores), 0) AS extract_scores, coalesce(len(list_intersect(a.scores, e.scores)), 0) AS shared_scores
  FROM api a FULL OUTER JOIN extract_rows e ON a.facility_id = e.facility_id
)
SELECT *, CASE WHEN extract_rows = 0 THEN 'only_api' WHEN api_records = 0 THEN 'only_extract'
               WHEN api_scores = shared_scores AND extract_scores = shared_scores THEN 'agree' ELSE 'differ' END AS status
FROM both_sides
