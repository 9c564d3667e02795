SELECT facility_id, facility_name, state, condition, measure_id, measure_name, score, sample, footnote,
       start_date, end_date, landed_at
FROM timely_effective_care
