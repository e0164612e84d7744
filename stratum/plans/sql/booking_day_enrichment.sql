-- Daily rows with the job's lead (latest period end on or before the day) and the partner's directory id.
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
             FROM cur c JOIN f USING (booking_id) LEFT JOIN staff_directory d ON d.staff_id = f.win),
b AS (SELECT booking_id, resolved_staff_id, dir_country_code AS country_code, job_id, client_code, loading,
             CAST(start_ts AS DATE) AS sd, CAST(end_ts AS DATE) AS ed,
             hour(start_ts) + minute(start_ts) / 60.0 AS s, hour(end_ts) + minute(end_ts) / 60.0 AS e
      FROM resolved
      WHERE lower(trim(status)) = 'confirmed' AND start_ts IS NOT NULL AND end_ts IS NOT NULL),
d AS (SELECT *, CAST(unnest(CASE WHEN sd <= ed THEN generate_series(sd, ed, INTERVAL 1 DAY)
                                 ELSE [CAST(sd AS TIMESTAMP), CAST(ed AS TIMESTAMP)] END) AS DATE) AS day FROM b),
k AS (SELECT *, CASE WHEN sd = ed THEN 'same' WHEN day = sd THEN 'first' WHEN day = ed THEN 'last' ELSE 'middle' END AS kind,
             CASE WHEN sd = ed THEN s WHEN day = ed THEN 9.0 ELSE s END AS hs,
             CASE WHEN sd = ed THEN e WHEN day = sd THEN 17.5 ELSE e END AS he
      FROM d),
hrs AS (SELECT booking_id, day, resolved_staff_id, country_code, job_id, client_code, loading,
               CASE WHEN kind = 'middle' THEN 8.0
                    WHEN hs <= 12 AND he <= 12 THEN he - greatest(hs, 9.0)
                    WHEN hs <= 12 AND he < 12.5 THEN 12.0 - greatest(hs, 9.0)
                    WHEN hs <= 12 THEN he - greatest(hs, 9.0) - 0.5
                    ELSE he - greatest(hs, 12.5) END * CAST(loading AS DOUBLE) / 100.0 AS work_hours
        FROM k),
hol AS (SELECT DISTINCT country_code, work_date FROM work_calendar WHERE date_status IN ('H', 'S')),
daily AS (
  SELECT h.booking_id, h.day, h.resolved_staff_id, h.country_code, h.job_id, h.client_code,
         CASE WHEN x.work_date IS NOT NULL THEN 0.0 ELSE h.work_hours END AS work_hours,
         CASE WHEN x.work_date IS NOT NULL THEN CAST(0 AS DECIMAL(6,2)) ELSE h.loading END AS loading,
         CAST(CASE WHEN x.work_date IS NOT NULL THEN 0 ELSE 1 END AS INTEGER) AS holiday_flag
  FROM hrs h LEFT JOIN hol x ON x.country_code = h.country_code AND x.work_date = h.day),
codes AS (SELECT DISTINCT trim(partner_code) AS partner_code FROM engagement_roles WHERE partner_code IS NOT NULL),
m AS (
  SELECT c.partner_code, d.staff_id,
         CASE WHEN d.staff_id = c.partner_code THEN 1
              WHEN right(d.staff_id, 6) = right(c.partner_code, 6) THEN 2
              WHEN d.staff_id IN ('CN' || c.partner_code, 'HK' || c.partner_code, 'MO' || c.partner_code) THEN 3
              WHEN regexp_full_match(d.staff_id, '[0-9]+') AND regexp_full_match(c.partner_code, '[0-9]+')
                   AND CAST(d.staff_id AS HUGEINT) = CAST(c.partner_code AS HUGEINT) THEN 4 END AS rule
  FROM codes c, staff_directory d),
pfm AS (SELECT partner_code, arg_min(staff_id, (rule, staff_id)) AS staff_id FROM m WHERE rule IS NOT NULL GROUP BY partner_code),
leads AS (
  SELECT y.booking_id, y.day, r.partner_code, r.manager_code
  FROM daily y LEFT JOIN engagement_roles r ON r.job_key = y.job_id AND r.period_end <= y.day
  QUALIFY row_number() OVER (PARTITION BY y.booking_id, y.day ORDER BY r.period_end DESC NULLS LAST, r.assignment_id) = 1)
SELECT y.booking_id, y.day, y.job_id, l.partner_code, l.manager_code, p.staff_id AS partner_staff_id
FROM daily y JOIN leads l USING (booking_id, day) LEFT JOIN pfm p ON p.partner_code = trim(l.partner_code)
