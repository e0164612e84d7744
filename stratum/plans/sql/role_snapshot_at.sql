-- The role table on 2024-01-15: the latest snapshot on or before that day, after the duplicate rule.
WITH r AS (SELECT * FROM (SELECT DISTINCT * FROM role_snapshots)
      QUALIFY rank() OVER (PARTITION BY role_id, snapshot_date ORDER BY role_code DESC NULLS LAST) = 1)
SELECT role_id, staff_id, staff_name, role_code, office_code, group_code, country_code, ou_status, termination_date
FROM r WHERE snapshot_date = (SELECT max(snapshot_date) FROM role_snapshots WHERE snapshot_date <= DATE '2024-01-15')
