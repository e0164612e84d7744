-- Every top-level record key per feed: nested if any value is an object or array, null if always null.
WITH r AS (
  SELECT feed, unnest(json_extract(response_data, '$.d.results[*]')) AS rec FROM feed_pages),
k AS (SELECT feed, rec, unnest(json_keys(rec)) AS field FROM r WHERE json_type(rec) = 'OBJECT'),
t AS (SELECT feed, field, json_type(json_extract(rec, '$."' || field || '"')) AS ty FROM k)
SELECT feed, field,
       CASE WHEN bool_or(ty IN ('OBJECT', 'ARRAY')) THEN 'nested' WHEN bool_and(ty = 'NULL') THEN 'null' ELSE 'scalar' END AS kind,
       count(*) AS records_with_key
FROM t GROUP BY feed, field
