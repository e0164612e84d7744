-- Clock-based hours per current booking and day (no calendar): same, first, middle and last days.
WITH cur AS (SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1),
b AS (SELECT booking_id, CAST(start_ts AS DATE) AS sd, CAST(end_ts AS DATE) AS ed,
             hour(start_ts) + minute(start_ts) / 60.0 AS s, hour(end_ts) + minute(end_ts) / 60.0 AS e, loading
      FROM cur WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL),
d AS (SELECT *, CAST(unnest(CASE WHEN sd <= ed THEN generate_series(sd, ed, INTERVAL 1 DAY)
                                 ELSE [CAST(sd AS TIMESTAMP), CAST(ed AS TIMESTAMP)] END) AS DATE) AS day FROM b),
k AS (SELECT *, CASE WHEN sd = ed THEN 'same' WHEN day = sd THEN 'first' WHEN day = ed THEN 'last' ELSE 'middle' END AS day_kind,
             CASE WHEN sd = ed THEN s WHEN day = ed THEN 9.0 ELSE s END AS hs,
             CASE WHEN sd = ed THEN e WHEN day = sd THEN 17.5 ELSE e END AS he
      FROM d)
SELECT booking_id, day, day_kind,
       CASE WHEN day_kind = 'middle' THEN 8.0
            WHEN hs <= 12 AND he <= 12 THEN he - greatest(hs, 9.0)
            WHEN hs <= 12 AND he < 12.5 THEN 12.0 - greatest(hs, 9.0)
            WHEN hs <= 12 THEN he - greatest(hs, 9.0) - 0.5
            ELSE he - greatest(hs, 12.5) END * CAST(loading AS DOUBLE) / 100.0 AS work_hours
FROM k
