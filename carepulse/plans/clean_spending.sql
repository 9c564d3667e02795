SELECT facility_id, facility_name, state, measure_id, measure_name, score, footnote, start_date, end_date,
       source_line, mspb_score, coalesce(mspb_score > 1.0, false) AS above_national_median
FROM (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         facility_name, state, measure_id, measure_name, score, footnote, start_date, end_date, source_line,
         CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(score AS DOUBLE) END AS mspb_score
  FROM medicare_spending
) s
