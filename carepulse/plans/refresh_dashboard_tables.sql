SELECT s.*, u.updated_hospitals
FROM summary s
JOIN (
  SELECT state, CAST(count(*) FILTER (WHERE source = 'update') AS BIGINT) AS updated_hospitals
  FROM current_listing
  GROUP BY state
) u ON s.state = u.state
