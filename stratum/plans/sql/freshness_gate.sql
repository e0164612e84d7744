-- Whether each finance input's newest date is the gate day (2025-12-31), and the verdict over all inputs.
WITH per AS (
  SELECT 'finance_entries.revenue' AS input, max(CAST(row_created AS DATE)) AS newest_date
  FROM finance_entries WHERE ledger = 'revenue'
  UNION ALL
  SELECT 'finance_entries.cash', max(CAST(row_created AS DATE)) FROM finance_entries WHERE ledger = 'cash'
  UNION ALL
  SELECT 'finance_entries.journal', max(CAST(row_created AS DATE)) FROM finance_entries WHERE ledger = 'journal'
  UNION ALL
  SELECT 'engagement_roles', max(period_end) FROM engagement_roles),
flags AS (
  SELECT input, newest_date, coalesce(newest_date = DATE '2025-12-31', false) AS ready, CAST(NULL AS DATE) AS oldest
  FROM per)
SELECT * FROM flags
UNION ALL
SELECT 'all', CAST(NULL AS DATE), bool_and(ready), min(newest_date) FROM flags
