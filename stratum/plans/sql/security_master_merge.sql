-- Master list after applying every drop in file-time order: retired tickers set InActive,
-- one row per key and drop, values of the last appearance, update time of the last change.
WITH s AS (SELECT *, strptime(regexp_extract(file_name, '(\d{14})', 1), '%Y%m%d%H%M%S') AS dt FROM security_drops),
dl AS (SELECT trim(ticker_symbol) AS t, min(dt) AS first_dt FROM s WHERE sheet = 'Delisted' GROUP BY 1),
st AS (SELECT trim(s.ticker_symbol) AS ticker_symbol, security_type, security_id, party_id,
              CASE WHEN dl.first_dt IS NOT NULL AND s.dt >= dl.first_dt THEN 'InActive' ELSE security_status END AS security_status,
              name, subscription_ticker, update_time, dt
       FROM s LEFT JOIN dl ON trim(s.ticker_symbol) = dl.t WHERE sheet <> 'Delisted'),
one AS (SELECT * FROM st QUALIFY row_number() OVER (PARTITION BY ticker_symbol, security_type, dt
                                                    ORDER BY update_time DESC, name DESC) = 1),
ch AS (SELECT *, lag(dt) OVER w IS NULL OR lag(security_id) OVER w IS DISTINCT FROM security_id OR lag(party_id) OVER w IS DISTINCT FROM party_id
          OR lag(security_status) OVER w IS DISTINCT FROM security_status OR lag(name) OVER w IS DISTINCT FROM name
          OR lag(subscription_ticker) OVER w IS DISTINCT FROM subscription_ticker AS chg
       FROM one WINDOW w AS (PARTITION BY ticker_symbol, security_type ORDER BY dt)),
agg AS (SELECT ticker_symbol, security_type, min(dt) AS create_time, max(CASE WHEN chg THEN dt END) AS update_time
        FROM ch GROUP BY ticker_symbol, security_type),
lst AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY ticker_symbol, security_type ORDER BY dt DESC) = 1)
SELECT l.ticker_symbol, l.security_type, l.security_id, l.party_id, l.security_status, l.name, l.subscription_ticker,
       a.create_time, a.update_time
FROM lst l JOIN agg a ON l.ticker_symbol = a.ticker_symbol AND l.security_type IS NOT DISTINCT FROM a.security_type
