-- Latest two fiscal years of revenue for jobs with a partner, converted to CNY.
WITH rev AS (SELECT * FROM finance_entries WHERE ledger = 'revenue'),
lines AS (
  SELECT * FROM rev
  WHERE fiscal_year_key >= (SELECT max(fiscal_year_key) - 1 FROM rev)
    AND job_key IN (SELECT job_key FROM engagement_roles WHERE partner_code IS NOT NULL)
)
SELECT l.job_key, trim(l.unit_key) AS unit_key, l.fiscal_year_key, sum(l.hours) AS hours,
       CAST(sum(round(l.amount, 13) * round(r.rate, 13)) AS DECIMAL(38,6)) AS revenue_cny,
       CAST(sum(round(l.margin, 13) * round(r.rate, 13)) AS DECIMAL(38,6)) AS margin_cny,
       CAST(sum(round(l.target_value, 13) * round(r.rate, 13)) AS DECIMAL(38,6)) AS target_cny
FROM lines l LEFT JOIN fx_rates r ON l.exchange_rate_key = r.exchange_rate_key
GROUP BY ALL
HAVING sum(l.amount) <> 0 OR sum(l.hours) <> 0 OR sum(l.margin) <> 0
