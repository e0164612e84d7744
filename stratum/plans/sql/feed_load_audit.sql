-- Per feed and load day: pages, declared and fetched records, pages refetched from an earlier load, and the shortfall.
WITH p AS (
  SELECT feed, CAST(batch_time AS DATE) AS load_date, object_count,
         coalesce(json_array_length(response_data, '$.d.results'), 0) AS fetched,
         batch_time > min(batch_time) OVER (PARTITION BY feed, query_url, response_data) AS refetched
  FROM feed_pages)
SELECT feed, load_date, count(*) AS pages, sum(object_count) AS declared, sum(fetched) AS fetched,
       count(*) FILTER (WHERE refetched) AS refetched_pages, sum(object_count) - sum(fetched) AS short
FROM p GROUP BY feed, load_date
