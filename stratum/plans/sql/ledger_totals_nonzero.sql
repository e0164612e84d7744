-- Totals per ledger, job and month, keeping groups with a known non-zero sum.
SELECT ledger, job_key, CAST(date_trunc('month', date_key) AS DATE) AS month,
       sum(amount) AS amount_sum, sum(hours) AS hours_sum, sum(margin) AS margin_sum,
       max(row_created) AS max_row_created
FROM finance_entries
GROUP BY ALL
HAVING sum(amount) <> 0 OR sum(hours) <> 0 OR sum(margin) <> 0
