-- Per not-null column of the serving table: feed rows where it is NULL, and all rows.
SELECT 'booking_id' AS column_name, count(*) FILTER (WHERE booking_id IS NULL) AS violations, count(*) AS total FROM booking_feed
UNION ALL SELECT 'staff_id', count(*) FILTER (WHERE staff_id IS NULL), count(*) FROM booking_feed
UNION ALL SELECT 'job_id', count(*) FILTER (WHERE job_id IS NULL), count(*) FROM booking_feed
UNION ALL SELECT 'start_ts', count(*) FILTER (WHERE start_ts IS NULL), count(*) FROM booking_feed
UNION ALL SELECT 'end_ts', count(*) FILTER (WHERE end_ts IS NULL), count(*) FROM booking_feed
UNION ALL SELECT 'loading', count(*) FILTER (WHERE loading IS NULL), count(*) FROM booking_feed
UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL), count(*) FROM booking_feed
