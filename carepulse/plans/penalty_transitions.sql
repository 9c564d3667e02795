SELECT cur.fiscal_year, prev.penalized AS was_penalized, cur.penalized AS now_penalized,
       CAST(count(*) AS BIGINT) AS hospitals
FROM facility_years cur
JOIN facility_years prev ON cur.facility_id = prev.facility_id AND prev.fiscal_year = cur.fiscal_year - 1
GROUP BY cur.fiscal_year, prev.penalized, cur.penalized
