-- One archive row per fetched page: records actually present, load time, URL and the unchanged response.
SELECT page_id, feed, page_num AS page_index, batch_time AS create_time,
       CAST(coalesce(json_array_length(response_data, '$.d.results'), 0) AS INTEGER) AS response_object_count,
       query_url, response_data AS payload
FROM feed_pages
