-- Every feed row numbered once in (booking_id, updated, loaded, other columns) order, pages of 5,000.
WITH n AS (
  SELECT row_number() OVER (ORDER BY booking_id NULLS FIRST, updated NULLS FIRST, loaded NULLS FIRST,
         employee_id NULLS FIRST, worker_id NULLS FIRST, staff_id NULLS FIRST, job_id NULLS FIRST, job_code NULLS FIRST,
         client_code NULLS FIRST, office_code NULLS FIRST, start_ts NULLS FIRST, end_ts NULLS FIRST,
         loading NULLS FIRST, status NULLS FIRST) AS row_number, booking_id, updated, loaded
  FROM booking_feed)
SELECT row_number, (row_number - 1) // 5000 AS page, booking_id, updated, loaded FROM n
