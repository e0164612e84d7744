-- Current bookings resolved against the directory (bare, CN, then HK probe; newest alias as fallback).
WITH cur AS (
  SELECT * FROM booking_feed
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1),
dir AS (SELECT staff_id, coalesce(term_date, DATE '1999-01-01') AS t FROM staff_directory),
al AS (SELECT worker_id, min(staff_id) AS alias_id
       FROM (SELECT * FROM staff_alias QUALIFY update_time = max(update_time) OVER (PARTITION BY worker_id))
       GROUP BY worker_id),
probes AS (SELECT staff_id AS x FROM cur WHERE staff_id IS NOT NULL
           UNION SELECT alias_id FROM al WHERE alias_id IS NOT NULL),
s1 AS (SELECT p.x, b.staff_id AS b_sid, b.t AS b_t, c.staff_id AS c_sid, c.t AS c_t
       FROM probes p LEFT JOIN dir b ON b.staff_id = p.x LEFT JOIN dir c ON c.staff_id = 'CN' || p.x),
s2 AS (SELECT x,
              CASE WHEN c_sid IS NOT NULL AND (b_sid IS NULL OR c_t > b_t) THEN c_sid ELSE b_sid END AS h1,
              CASE WHEN c_sid IS NOT NULL AND (b_sid IS NULL OR c_t > b_t) THEN c_t ELSE b_t END AS h1_t,
              CASE WHEN c_sid IS NOT NULL THEN 'CN' || x ELSE x END AS id1
       FROM s1),
s3 AS (SELECT s2.*, k.staff_id AS k_sid, k.t AS k_t FROM s2 LEFT JOIN dir k ON k.staff_id = 'HK' || s2.id1),
res AS (SELECT x, CASE WHEN k_sid IS NOT NULL AND (h1 IS NULL OR k_t > h1_t) THEN k_sid ELSE h1 END AS win,
               CASE WHEN k_sid IS NOT NULL THEN 'HK' || id1 ELSE id1 END AS rid
        FROM s3),
j AS (SELECT c.booking_id, c.staff_id, r1.win AS w1, r1.rid AS rid1, a.worker_id AS a_worker, a.alias_id,
             r2.win AS w2, r2.rid AS rid2
      FROM cur c LEFT JOIN res r1 ON r1.x = c.staff_id
      LEFT JOIN al a ON r1.win IS NULL AND a.worker_id = c.worker_id
      LEFT JOIN res r2 ON r2.x = a.alias_id),
f AS (SELECT booking_id,
             CASE WHEN w1 IS NOT NULL THEN rid1 WHEN a_worker IS NOT NULL THEN coalesce(rid2, alias_id)
                  ELSE coalesce(rid1, staff_id) END AS resolved_staff_id,
             CASE WHEN w1 IS NOT NULL THEN w1 WHEN a_worker IS NOT NULL THEN w2 END AS win
      FROM j),
resolved AS (SELECT c.*, f.resolved_staff_id, d.country_code AS dir_country_code, d.staff_name, d.job_title,
                    d.term_flag, d.staff_id IS NOT NULL AS matched
             FROM cur c JOIN f USING (booking_id) LEFT JOIN staff_directory d ON d.staff_id = f.win)
SELECT booking_id, resolved_staff_id, dir_country_code AS country_code, staff_name, job_title, term_flag, matched
FROM resolved
