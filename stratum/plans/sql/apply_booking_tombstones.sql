-- Current bookings without any booking that has a deletion notice in either feed.
WITH cur AS (SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1)
SELECT booking_id, staff_id, job_id, status, updated FROM cur
WHERE booking_id NOT IN (SELECT booking_id FROM booking_deletes WHERE booking_id IS NOT NULL)
