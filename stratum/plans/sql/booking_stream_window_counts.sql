-- Rows and distinct bookings per whole hour of arrival.
SELECT date_trunc('hour', loaded) AS window_start, date_trunc('hour', loaded) + INTERVAL 1 HOUR AS window_end,
       count(*) AS rows, count(DISTINCT booking_id) AS bookings
FROM booking_feed GROUP BY 1, 2
