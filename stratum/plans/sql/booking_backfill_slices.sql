-- 30-day slices every 29 days from midnight of the first update; the last ends just past the final update.
WITH b AS (SELECT date_trunc('day', min(updated)) AS s0, max(updated) + INTERVAL 1 MICROSECOND AS e FROM booking_feed),
sl AS (
  SELECT s0 + i * INTERVAL 29 DAY AS slice_start, least(s0 + i * INTERVAL 29 DAY + INTERVAL 30 DAY, e) AS slice_end
  FROM b, range(0, 100000) t(i) WHERE s0 + i * INTERVAL 29 DAY < e)
SELECT slice_start, slice_end,
       (SELECT count(*) FROM booking_feed f WHERE f.updated >= sl.slice_start AND f.updated < sl.slice_end) AS rows
FROM sl
