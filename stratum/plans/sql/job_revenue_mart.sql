-- Monthly job revenue mart: revenue lines since 2024-07-01 without an exclusion,
-- with the job's latest engagement lead, zero groups dropped.
WITH leads AS (
  SELECT job_key, partner_code, manager_code
  FROM (SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY period_end DESC, assignment_id ASC) AS rn
        FROM engagement_roles) WHERE rn = 1
)
SELECT f.job_key, trim(f.unit_key) AS unit_key, CAST(date_trunc('month', f.date_key) AS DATE) AS month,
       f.exchange_rate_key, f.client_key, l.partner_code, l.manager_code,
       sum(f.amount) AS revenue, sum(f.hours) AS hours, sum(f.margin) AS margin, sum(f.target_value) AS target_value
FROM finance_entries f LEFT JOIN leads l ON f.job_key = l.job_key
WHERE f.ledger = 'revenue' AND f.date_key >= DATE '2024-07-01' AND f.exclusion_key IS NULL
GROUP BY ALL
HAVING sum(f.amount) <> 0 OR sum(f.hours) <> 0 OR sum(f.margin) <> 0
