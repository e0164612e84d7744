-- Type-2 role history from daily snapshots: versions are runs of consecutive
-- snapshot dates with equal values; absence closes a version on the next date.
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx,
                  lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt
           FROM (SELECT DISTINCT snapshot_date FROM role_snapshots)),
r AS (SELECT * FROM (SELECT DISTINCT * FROM role_snapshots)
      QUALIFY rank() OVER (PARTITION BY role_id, snapshot_date ORDER BY role_code DESC NULLS LAST) = 1),
x AS (SELECT r.*, d.idx,
             lag(d.idx) OVER w AS pidx,
             (lag(staff_id) OVER w) IS NOT DISTINCT FROM staff_id AND (lag(staff_name) OVER w) IS NOT DISTINCT FROM staff_name
             AND (lag(role_code) OVER w) IS NOT DISTINCT FROM role_code AND (lag(office_code) OVER w) IS NOT DISTINCT FROM office_code
             AND (lag(group_code) OVER w) IS NOT DISTINCT FROM group_code AND (lag(country_code) OVER w) IS NOT DISTINCT FROM country_code
             AND (lag(ou_status) OVER w) IS NOT DISTINCT FROM ou_status
             AND (lag(termination_date) OVER w) IS NOT DISTINCT FROM termination_date AS same
      FROM r JOIN d USING (snapshot_date)
      WINDOW w AS (PARTITION BY role_id ORDER BY d.idx)),
v AS (SELECT *, sum(CASE WHEN pidx IS NULL OR pidx <> idx - 1 OR NOT same THEN 1 ELSE 0 END)
                OVER (PARTITION BY role_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS vid FROM x),
g AS (SELECT role_id, vid, any_value(staff_id) AS staff_id, any_value(staff_name) AS staff_name,
             any_value(role_code) AS role_code, any_value(office_code) AS office_code,
             any_value(group_code) AS group_code, any_value(country_code) AS country_code,
             any_value(ou_status) AS ou_status, any_value(termination_date) AS termination_date,
             min(snapshot_date) AS valid_from, max(idx) AS last_idx
      FROM v GROUP BY role_id, vid)
SELECT role_id, staff_id, staff_name, role_code, office_code, group_code, country_code, ou_status,
       termination_date, valid_from, coalesce(d.nxt, DATE '9999-12-31') AS valid_to
FROM g LEFT JOIN d ON d.idx = g.last_idx
