-- Target: current bookings of rows loaded before 2025-01-01; merge feed rows updated at or after its latest update.
WITH t AS (SELECT * FROM (SELECT * FROM booking_feed WHERE loaded < TIMESTAMP '2025-01-01 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1),
m AS (SELECT max(updated) AS mark FROM t),
u AS (SELECT * FROM t UNION ALL SELECT f.* FROM booking_feed f, m WHERE m.mark IS NULL OR f.updated >= m.mark),
merged AS (SELECT * FROM u
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1)
SELECT booking_id, staff_id, job_id, start_ts, end_ts, loading, status, updated, loaded FROM merged
