-- Current bookings (latest version; exact repeats once) minus those deleted at or after their current update.
WITH cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM booking_feed)
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1
)
SELECT c.* FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM booking_deletes d WHERE d.booking_id = c.booking_id AND d.deleted_at >= c.updated)
