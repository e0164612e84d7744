-- Rows grouped by whole days between update and arrival (truncated toward zero), delays over one day.
WITH d AS (
  SELECT CAST(trunc(date_diff('microsecond', updated, loaded) / 86400000000.0) AS INTEGER) AS delay_days, staff_id
  FROM booking_feed)
SELECT delay_days, count(*) AS rows,
       coalesce(list(DISTINCT staff_id ORDER BY staff_id) FILTER (WHERE staff_id IS NOT NULL), []) AS staff_ids
FROM d WHERE delay_days > 1 GROUP BY delay_days
