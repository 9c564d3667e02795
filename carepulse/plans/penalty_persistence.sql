, bounds AS (
  SELECT facility_id, max(fiscal_year) AS last_year FROM facility_years GROUP BY facility_id
),
breaks AS (
  -- latest year, at or before the last year, that is not a penalized year
  -- (either unreported or not penalized); the streak runs after it
  SELECT b.facility_id, b.last_year,
         (SELECT max(y.fiscal_year) FROM facility_years y
          WHERE y.facility_id = b.facility_id AND NOT y.penalized) AS last_clean,
         (SELECT max(g.yr) FROM (
            SELECT fy.fiscal_year - 1 AS yr FROM facility_years fy
            WHERE fy.facility_id = b.facility_id
              AND fy.fiscal_year - 1 NOT IN (SELECT z.fiscal_year FROM facility_years z WHERE z.facility_id = b.facility_id)
          ) g) AS last_gap
  FROM bounds b
)
SELECT y.facility_id,
       CAST(count(*) AS INTEGER) AS years_reported,
       CAST(count(*) FILTER (WHERE penalized) AS INTEGER) AS years_penalized,
       CAST(min(fiscal_year) AS INTEGER) AS first_year,
       CAST(max(fiscal_year) AS INTEGER) AS last_year,
       CAST(count(*) FILTER (WHERE penalized
                             AND fiscal_year > coalesce(greatest(k.last_clean, k.last_gap), k.last_clean, k.last_gap, -1))
            AS INTEGER) AS current_streak,
       (count(*) FILTER (WHERE penalized) = count(*) AND count(*) >= 3) AS persistent
FROM facility_years y JOIN breaks k ON y.facility_id = k.facility_id
GROUP BY y.facility_id
