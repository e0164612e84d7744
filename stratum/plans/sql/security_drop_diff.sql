-- Distinct rows present in only one of the first and last drops (NULL equals NULL).
WITH s AS (SELECT *, strptime(regexp_extract(file_name, '(\d{14})', 1), '%Y%m%d%H%M%S') AS dt FROM security_drops),
r AS (SELECT dt, sheet, trim(ticker_symbol) AS ticker_symbol, security_type, security_id, party_id, security_status,
             name, subscription_ticker, delisted_date FROM s),
l AS (SELECT DISTINCT * EXCLUDE (dt) FROM r WHERE dt = (SELECT min(dt) FROM s)),
h AS (SELECT DISTINCT * EXCLUDE (dt) FROM r WHERE dt = (SELECT max(dt) FROM s))
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM h)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM h EXCEPT SELECT * FROM l)
