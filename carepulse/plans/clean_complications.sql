SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
       facility_name, state, measure_id, measure_name, compared_to_national, denominator, score,
       lower_estimate, higher_estimate, footnote, start_date, end_date,
       CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END AS score_numeric,
       CASE WHEN regexp_full_match(lower_estimate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(lower_estimate AS DOUBLE) END AS lower_numeric,
       CASE WHEN regexp_full_match(higher_estimate, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(higher_estimate AS DOUBLE) END AS higher_numeric,
       CASE WHEN regexp_full_match(denominator, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(denominator AS DOUBLE) END AS denominator_numeric,
       coalesce(starts_with(measure_id, 'MORT_'), false) AS is_mortality
FROM complications_deaths
