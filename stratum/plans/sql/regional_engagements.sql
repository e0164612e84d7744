-- Regional period-close rows re-united with region-prefixed assignment keys.
SELECT region || CAST(assignment_id AS VARCHAR) AS assignment_key, region, job_key, period_end,
       partner_code, manager_code
FROM engagement_roles
