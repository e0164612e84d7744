-- Staff records of pages counted once: hire date and issued-year lists in display form, shifted eight hours.
WITH pg AS (SELECT * FROM feed_pages WHERE feed = 'staff'
            QUALIFY row_number() OVER (PARTITION BY feed, query_url, response_data ORDER BY batch_time, page_id) = 1),
r AS (SELECT page_id, json_extract(response_data, '$.d.results') AS res FROM pg),
e AS (SELECT page_id, CAST(i + 1 AS INTEGER) AS position, json_extract(res, '$[' || i || ']') AS rec
      FROM r, LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(res), 0) AS BIGINT))) AS i)),
v AS (SELECT page_id, position, json_extract_string(rec, '$.hireDate') AS hire_raw,
             json_extract_string(rec, '$.issuedDates') AS issued_raw FROM e)
SELECT page_id, position, hire_raw, CASE WHEN length(hire_raw) > 18 AND regexp_full_match(hire_raw, '(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)\d*(Z|[+-]\d{2}:?\d{2})?')
                THEN coalesce(strftime(try_strptime(regexp_extract(hire_raw, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 1) || ' ' || regexp_extract(hire_raw, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 2), '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p'), '')
            WHEN length(hire_raw) = 4 AND regexp_full_match(hire_raw, '\d{4}')
                THEN strftime(make_timestamp(CAST(hire_raw AS INTEGER), 1, 1, 12, 0, 0) + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p')
            ELSE '' END AS hire_date,
       issued_raw,
       coalesce(array_to_string(list_filter(list_transform(string_split(issued_raw, ','), lambda x: CASE WHEN length(x) > 18 AND regexp_full_match(x, '(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2}(\.\d{1,6})?)\d*(Z|[+-]\d{2}:?\d{2})?')
                THEN coalesce(strftime(try_strptime(regexp_extract(x, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 1) || ' ' || regexp_extract(x, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})', 2), '%Y-%m-%d %H:%M:%S') + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p'), '')
            WHEN length(x) = 4 AND regexp_full_match(x, '\d{4}')
                THEN strftime(make_timestamp(CAST(x AS INTEGER), 1, 1, 12, 0, 0) + INTERVAL 8 HOUR, '%m/%d/%Y %I:%M:%S %p')
            ELSE '' END), lambda s: s <> ''), ','), '') AS issued_dates
FROM v
