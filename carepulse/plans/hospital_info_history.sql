, events AS (
  SELECT facility_id, hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating,
         emergency_services, CAST(NULL AS TIMESTAMPTZ) AS valid_from
  FROM base
  UNION
  SELECT DISTINCT facility_id, hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating,
         emergency_services, release_ts
  FROM update_rows WHERE facility_id IS NOT NULL
),
ordered AS (
  SELECT *, lag(struct_pack(hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating,
                            emergency_services))
              OVER w AS prev
  FROM events
  WINDOW w AS (PARTITION BY facility_id ORDER BY valid_from NULLS FIRST, hospital_overall_rating NULLS LAST,
               hospital_ownership NULLS LAST, hospital_name NULLS LAST, state NULLS LAST,
               hospital_type NULLS LAST, emergency_services NULLS LAST)
),
versions AS (
  SELECT * EXCLUDE (prev) FROM ordered
  WHERE prev IS NULL
     OR prev IS DISTINCT FROM struct_pack(hospital_name, state, hospital_type, hospital_ownership,
                                          hospital_overall_rating, emergency_services)
)
SELECT facility_id, hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating,
       emergency_services, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY facility_id ORDER BY valid_from NULLS FIRST, hospital_overall_rating NULLS LAST,
             hospital_ownership NULLS LAST, hospital_name NULLS LAST, state NULLS LAST,
             hospital_type NULLS LAST, emergency_services NULLS LAST)
