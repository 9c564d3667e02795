-- Base listing and newest re-release per hospital, written for DuckDB.
WITH
base_rows AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating, emergency_services
  FROM hospital_general_info
),
base AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id
                                 ORDER BY hospital_overall_rating NULLS LAST, hospital_ownership NULLS LAST,
                                          hospital_name NULLS LAST, state NULLS LAST, hospital_type NULLS LAST,
                                          emergency_services NULLS LAST) AS rn
    FROM base_rows WHERE facility_id IS NOT NULL
  ) r WHERE rn = 1
),
update_rows AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         hospital_name, state, hospital_type, hospital_ownership, hospital_overall_rating, emergency_services,
         release_ts
  FROM hospital_info_updates
),
newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id
                                 ORDER BY release_ts DESC, hospital_overall_rating NULLS LAST,
                                          hospital_ownership NULLS LAST, hospital_name NULLS LAST, state NULLS LAST,
                                          hospital_type NULLS LAST, emergency_services NULLS LAST) AS rn
    FROM update_rows WHERE facility_id IS NOT NULL
  ) r WHERE rn = 1
),
current_listing AS (
  SELECT coalesce(u.facility_id, b.facility_id) AS facility_id,
         CASE WHEN u.release_ts IS NOT NULL THEN u.hospital_name ELSE b.hospital_name END AS hospital_name,
         CASE WHEN u.release_ts IS NOT NULL THEN u.state ELSE b.state END AS state,
         CASE WHEN u.release_ts IS NOT NULL THEN u.hospital_type ELSE b.hospital_type END AS hospital_type,
         CASE WHEN u.release_ts IS NOT NULL THEN u.hospital_ownership ELSE b.hospital_ownership END AS hospital_ownership,
         CASE WHEN u.release_ts IS NOT NULL THEN u.hospital_overall_rating ELSE b.hospital_overall_rating END
           AS hospital_overall_rating,
         CASE WHEN u.release_ts IS NOT NULL THEN u.emergency_services ELSE b.emergency_services END AS emergency_services,
         CASE WHEN u.release_ts IS NOT NULL THEN 'update' ELSE 'base' END AS source,
         u.release_ts
  FROM base b FULL OUTER JOIN newest u ON b.facility_id = u.facility_id
)
