-- Ten jobs with the most current bookings (latest version per booking), ties by smaller job_id.
WITH cur AS (
  SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST) = 1
), counts AS (SELECT job_id, count(*) AS bookings FROM cur GROUP BY job_id)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, job_id) AS INTEGER) AS rank, job_id, bookings
FROM counts ORDER BY bookings DESC, job_id LIMIT 10
