-- Each client's revenue less collections in CNY, month by month from its first line, months without lines included.
WITH lines AS (
  SELECT client_key, CAST(date_trunc('month', date_key) AS DATE) AS month, ledger = 'revenue' AS is_revenue,
         coalesce(round(CAST(amount AS DECIMAL(20,3)) * CAST(rate AS DECIMAL(18,13)), 2), 0) AS cny
  FROM finance_entries LEFT JOIN fx_rates USING (exchange_rate_key) WHERE ledger IN ('revenue', 'cash', 'journal')),
spans AS (
  SELECT client_key, generate_series(CAST(min(month) AS TIMESTAMP), CAST((SELECT max(month) FROM lines) AS TIMESTAMP), INTERVAL 1 MONTH) AS months
  FROM lines GROUP BY client_key),
every_month AS (SELECT client_key, CAST(unnest(months) AS DATE) AS month FROM spans),
sums AS (
  SELECT m.client_key, m.month, coalesce(sum(cny) FILTER (is_revenue), 0) AS revenue, coalesce(sum(cny) FILTER (NOT is_revenue), 0) AS collected
  FROM every_month m LEFT JOIN lines l ON l.client_key IS NOT DISTINCT FROM m.client_key AND l.month = m.month GROUP BY m.client_key, m.month)
SELECT client_key, month, CAST(revenue AS DECIMAL(28,2)) AS revenue_cny, CAST(collected AS DECIMAL(28,2)) AS collected_cny,
       CAST(sum(revenue - collected) OVER (PARTITION BY client_key ORDER BY month) AS DECIMAL(28,2)) AS balance_cny
FROM sums
