-- Certificate issue and expiry epochs ('/Date(...)/', 10 or 13 digits) in display form, shifted eight hours.
WITH pg AS (SELECT * FROM feed_pages WHERE feed = 'certification'
            QUALIFY row_number() OVER (PARTITION BY feed, query_url, response_data ORDER BY batch_time, page_id) = 1),
r AS (SELECT page_id, json_extract(response_data, '$.d.results') AS res FROM pg),
e AS (SELECT page_id, CAST(i + 1 AS INTEGER) AS position, json_extract(res, '$[' || i || ']') AS rec
      FROM r, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(res), 0) AS BIGINT))) AS i)),
c AS (SELECT page_id, position, json_extract(rec, '$.certificates') AS certs FROM e
      WHERE json_type(json_extract(rec, '$.certificates')) = 'ARRAY'),
ce AS (SELECT page_id, position, CAST(j + 1 AS INTEGER) AS cert_index, json_extract(certs, '$[' || j || ']') AS cert
       FROM c, LATERAL (SELECT unnest(range(CAST(json_array_length(certs) AS BIGINT))) AS j)),
v AS (SELECT page_id, position, cert_index, json_extract_string(cert, '$.issued') AS issued_raw,
             json_extract_string(cert, '$.expires') AS expires_raw FROM ce),
d AS (SELECT *, regexp_extract(issued_raw, '(\d+)', 1) AS di, regexp_extract(expires_raw, '(\d+)', 1) AS de FROM v)
SELECT page_id, position, cert_index, issued_raw,
       strftime(CASE length(di) WHEN 10 THEN to_timestamp(CAST(di AS BIGINT)) WHEN 13 THEN to_timestamp(CAST(di AS BIGINT) // 1000) END
                AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p') AS issued,
       expires_raw,
       strftime(CASE length(de) WHEN 10 THEN to_timestamp(CAST(de AS BIGINT)) WHEN 13 THEN to_timestamp(CAST(de AS BIGINT) // 1000) END
                AT TIME ZONE 'UTC' + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p') AS expires
FROM d
