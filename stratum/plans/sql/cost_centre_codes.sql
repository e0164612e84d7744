-- Cost centre of each staff group, from its name and code.
SELECT group_id, group_code, group_name, split_part(group_name, ' ', 1) || group_code AS cost_centre_code,
       substr(group_name, 5) AS cost_centre
FROM org_groups
