-- Change log of the securities history: 'A' for a key's first version, 'U' after.
WITH s AS (SELECT *, strptime(regexp_extract(file_name, '(\d{14})', 1), '%Y%m%d%H%M%S') AS dt FROM security_drops),
dl AS (SELECT trim(ticker_symbol) AS t, min(dt) AS first_dt FROM s WHERE sheet = 'Delisted' GROUP BY 1),
st AS (SELECT trim(s.ticker_symbol) AS ticker_symbol, security_type, security_id, party_id,
              CASE WHEN dl.first_dt IS NOT NULL AND s.dt >= dl.first_dt THEN 'InActive' ELSE security_status END AS security_status,
              name, subscription_ticker, update_time, dt
       FROM s LEFT JOIN dl ON trim(s.ticker_symbol) = dl.t WHERE sheet <> 'Delisted'),
k AS (SELECT *, lag(dt) OVER w IS NULL OR lag(security_id) OVER w IS DISTINCT FROM security_id OR lag(party_id) OVER w IS DISTINCT FROM party_id
          OR lag(security_status) OVER w IS DISTINCT FROM security_status OR lag(name) OVER w IS DISTINCT FROM name
          OR lag(subscription_ticker) OVER w IS DISTINCT FROM subscription_ticker AS keep
      FROM st WINDOW w AS (PARTITION BY ticker_symbol, security_type ORDER BY update_time, dt, name)),
v AS (SELECT * FROM k WHERE keep
      QUALIFY row_number() OVER (PARTITION BY ticker_symbol, security_type, update_time ORDER BY dt DESC, name DESC) = 1)
SELECT ticker_symbol, security_type, update_time AS start_dt,
       coalesce(lead(update_time) OVER (PARTITION BY ticker_symbol, security_type ORDER BY update_time),
                TIMESTAMP '9999-12-31 00:00:00') AS end_dt,
       CASE WHEN row_number() OVER (PARTITION BY ticker_symbol, security_type ORDER BY update_time) = 1 THEN 'A' ELSE 'U' END AS mark,
       security_status, name
FROM v
