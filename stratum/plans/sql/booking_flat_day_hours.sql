-- Flat planned hours (loading x 0.08) per current booking and calendar day of its span.
WITH cur AS (SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1),
ok AS (SELECT booking_id, CAST(start_ts AS DATE) AS sd, CAST(end_ts AS DATE) AS ed, loading FROM cur
       WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND loading IS NOT NULL
         AND CAST(start_ts AS DATE) <= CAST(end_ts AS DATE))
SELECT booking_id, CAST(unnest(generate_series(sd, ed, INTERVAL 1 DAY)) AS DATE) AS day,
       CAST(loading * 0.08 AS DECIMAL(10,4)) AS flat_hours
FROM ok
