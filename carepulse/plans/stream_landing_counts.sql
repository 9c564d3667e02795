SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, measure_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed_at > ((CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(end_date, '%m/%d/%Y') END::DATE + INTERVAL 180 DAY)::TIMESTAMP AT TIME ZONE 'UTC')) AS BIGINT) AS late_rows
FROM timely_effective_care
GROUP BY 1, 2
