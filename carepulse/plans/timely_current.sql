-- Current version of every timely-care measurement, written for DuckDB:
-- per (padded id, measure, start date, end date) the row landed last, ties
-- to the greatest score text (nulls last), with versions and distinct scores.
WITH
timely AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         facility_name, state, measure_id, score, sample, footnote, start_date, end_date, landed_at
  FROM timely_effective_care
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                            ORDER BY landed_at DESC, score DESC NULLS LAST, sample DESC NULLS LAST,
                                     footnote DESC NULLS LAST, facility_name DESC NULLS LAST,
                                     state DESC NULLS LAST) AS rn
  FROM timely
),
version_counts AS (
  SELECT facility_id, measure_id, start_date, end_date,
         CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT score) AS BIGINT) AS distinct_scores
  FROM timely
  GROUP BY facility_id, measure_id, start_date, end_date
),
current_rows AS (
  SELECT r.facility_id, r.measure_id, r.start_date, r.end_date, r.facility_name, r.state,
         r.score, r.sample, r.footnote, r.landed_at,
         CASE WHEN regexp_full_match(r.score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(r.score AS DOUBLE) END
           AS score_numeric,
         v.versions, v.distinct_scores,
         CASE WHEN regexp_full_match(r.end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(r.end_date, '%m/%d/%Y') END::DATE AS end_day
  FROM ranked r
  JOIN version_counts v
    ON r.facility_id = v.facility_id AND r.measure_id = v.measure_id
   AND r.start_date = v.start_date AND r.end_date = v.end_date
  WHERE r.rn = 1
)
