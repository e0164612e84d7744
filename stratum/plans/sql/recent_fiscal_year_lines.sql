-- Lines of each ledger's latest three fiscal years with the first date of that range.
WITH kept AS (
  SELECT entry_id, ledger, fiscal_year_key, date_key
  FROM (SELECT *, max(fiscal_year_key) OVER (PARTITION BY ledger) AS mx FROM finance_entries)
  WHERE fiscal_year_key >= mx - 2
)
SELECT *, min(date_key) OVER (PARTITION BY ledger) AS range_start FROM kept
