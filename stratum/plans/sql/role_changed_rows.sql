-- Distinct rows of each snapshot that were not in the previous snapshot (NULL equals NULL).
WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
           FROM (SELECT DISTINCT snapshot_date FROM role_snapshots)),
r AS (SELECT DISTINCT d.idx, role_id, staff_id, staff_name, role_code, office_code, group_code, country_code,
             ou_status, termination_date FROM role_snapshots JOIN d USING (snapshot_date)),
n AS (SELECT * FROM r EXCEPT SELECT idx + 1, role_id, staff_id, staff_name, role_code, office_code, group_code,
             country_code, ou_status, termination_date FROM r)
SELECT d.snapshot_date, n.role_id, n.staff_id, n.staff_name, n.role_code, n.office_code, n.group_code,
       n.country_code, n.ou_status, n.termination_date
FROM n JOIN d USING (idx)
