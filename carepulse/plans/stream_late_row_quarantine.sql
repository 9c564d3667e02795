SELECT facility_id, facility_name, state, condition, measure_id, measure_name, score, sample, footnote,
       start_date, end_date, landed_at,
       CASE WHEN reason IS NULL THEN 'main' ELSE 'quarantine' END AS route, reason
FROM (
  SELECT *,
         CASE
           WHEN NOT coalesce(regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'), false)
                OR CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(end_date, '%m/%d/%Y') END IS NULL THEN 'bad_date'
           WHEN landed_at > ((CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(end_date, '%m/%d/%Y') END::DATE + INTERVAL 180 DAY)::TIMESTAMP AT TIME ZONE 'UTC') THEN 'late'
         END AS reason
  FROM timely_effective_care
) routed
