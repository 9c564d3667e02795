, rows AS (
  SELECT * FROM master WHERE mspb_score IS NOT NULL AND star_rating IS NOT NULL
),
stats AS (
  SELECT 'ALL' AS ownership_category, count(*) AS n, corr(mspb_score, star_rating) AS r,
         var_pop(mspb_score) AS vx, var_pop(star_rating) AS vy
  FROM rows
  UNION ALL
  SELECT ownership_category, count(*), corr(mspb_score, star_rating), var_pop(mspb_score), var_pop(star_rating)
  FROM rows
  WHERE ownership_category IS NOT NULL
  GROUP BY ownership_category
)
SELECT ownership_category, CAST(n AS BIGINT) AS hospitals,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 AND NOT isnan(r) THEN greatest(-1.0, least(1.0, r)) END AS correlation
FROM stats
