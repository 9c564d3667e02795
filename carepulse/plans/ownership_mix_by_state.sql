SELECT state, ownership_category, CAST(count(*) AS BIGINT) AS hospitals,
       count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY state) AS pct_of_state
FROM master
WHERE state IS NOT NULL
GROUP BY state, ownership_category
