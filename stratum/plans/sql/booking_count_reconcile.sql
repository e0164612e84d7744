-- Per day of update: feed rows, distinct rows, and current bookings whose current update falls that day.
WITH cur AS (SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1),
f AS (SELECT CAST(updated AS DATE) AS day, count(*) AS feed_rows FROM booking_feed GROUP BY 1),
d AS (SELECT CAST(updated AS DATE) AS day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM booking_feed) GROUP BY 1),
c AS (SELECT CAST(updated AS DATE) AS day, count(*) AS landed FROM cur GROUP BY 1)
SELECT day, coalesce(feed_rows, 0) AS feed_rows, coalesce(distinct_rows, 0) AS distinct_rows, coalesce(landed, 0) AS landed
FROM f FULL JOIN d USING (day) FULL JOIN c USING (day)
