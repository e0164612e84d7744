-- Non-zero cash and journal lines of each ledger's latest three fiscal years, merged as a set.
WITH leads AS (
  SELECT job_key, partner_code
  FROM (SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY period_end DESC, assignment_id ASC) AS rn
        FROM engagement_roles) WHERE rn = 1
),
floors AS (SELECT ledger, max(fiscal_year_key) - 2 AS fy FROM finance_entries GROUP BY ledger)
SELECT f.ledger, f.job_key, f.client_key, f.bill_key, trim(f.unit_key) AS unit_key, f.fiscal_year_key,
       f.date_key, f.amount, f.receipt_date, l.partner_code
FROM finance_entries f JOIN floors x ON f.ledger = x.ledger AND f.fiscal_year_key >= x.fy
LEFT JOIN leads l ON f.job_key = l.job_key
WHERE f.ledger = 'cash' AND f.amount <> 0
UNION
SELECT f.ledger, f.job_key, f.client_key, f.bill_key, trim(f.unit_key) AS unit_key, f.fiscal_year_key,
       f.date_key, f.amount, f.receipt_date, l.partner_code
FROM finance_entries f JOIN floors x ON f.ledger = x.ledger AND f.fiscal_year_key >= x.fy
LEFT JOIN leads l ON f.job_key = l.job_key
WHERE f.ledger = 'journal' AND f.amount <> 0
