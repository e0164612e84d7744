-- Role history where absence keeps a version open: a version starts when a
-- key's values differ from its previous appearance and ends at the next start.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM role_snapshots)
      QUALIFY rank() OVER (PARTITION BY role_id, snapshot_date ORDER BY role_code DESC NULLS LAST) = 1),
x AS (SELECT r.*,
             (lag(snapshot_date) OVER w) IS NOT NULL
             AND (lag(staff_id) OVER w) IS NOT DISTINCT FROM staff_id AND (lag(staff_name) OVER w) IS NOT DISTINCT FROM staff_name
             AND (lag(role_code) OVER w) IS NOT DISTINCT FROM role_code AND (lag(office_code) OVER w) IS NOT DISTINCT FROM office_code
             AND (lag(group_code) OVER w) IS NOT DISTINCT FROM group_code AND (lag(country_code) OVER w) IS NOT DISTINCT FROM country_code
             AND (lag(ou_status) OVER w) IS NOT DISTINCT FROM ou_status
             AND (lag(termination_date) OVER w) IS NOT DISTINCT FROM termination_date AS same
      FROM r WINDOW w AS (PARTITION BY role_id ORDER BY snapshot_date))
SELECT role_id, staff_id, staff_name, role_code, office_code, group_code, country_code, ou_status,
       termination_date, snapshot_date AS valid_from,
       coalesce(lead(snapshot_date) OVER (PARTITION BY role_id ORDER BY snapshot_date), DATE '9999-12-31') AS valid_to
FROM x WHERE NOT same
