WITH pages AS (
  SELECT dataset_id, page_offset, body
  FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, page_offset ORDER BY page_id) AS rn
    FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL
  ) p
  WHERE rn = 1
),
records AS (
  SELECT dataset_id, page_offset,
         json_transform(body, '[{"facility_id": "VARCHAR", "facility_name": "VARCHAR", "state": "VARCHAR",
                                 "measure_id": "VARCHAR", "score": "VARCHAR", "footnote": "VARCHAR",
                                 "start_date": "VARCHAR", "end_date": "VARCHAR", "updated_on": "VARCHAR"}]') AS arr
  FROM pages
),
indexed AS (
  SELECT dataset_id, page_offset, arr, unnest(generate_series(1, len(arr))) AS i FROM records
)
SELECT dataset_id, page_offset, CAST(i - 1 AS INTEGER) AS record_index,
       arr[i].facility_id AS facility_id, arr[i].facility_name AS facility_name, arr[i].state AS state,
       arr[i].measure_id AS measure_id, arr[i].score AS score, arr[i].footnote AS footnote,
       arr[i].start_date AS start_date, arr[i].end_date AS end_date, arr[i].updated_on AS updated_on
FROM indexed
