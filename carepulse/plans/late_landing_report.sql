SELECT measure_id, end_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE landed_at > ((CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(end_date, '%m/%d/%Y') END::DATE + INTERVAL 180 DAY)::TIMESTAMP AT TIME ZONE 'UTC')) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE landed_at > ((CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(end_date, '%m/%d/%Y') END::DATE + INTERVAL 180 DAY)::TIMESTAMP AT TIME ZONE 'UTC')) * 1e0 / count(*) AS late_share,
       min(landed_at) AS first_landed,
       max(landed_at) AS last_landed
FROM timely_effective_care
GROUP BY measure_id, end_date
