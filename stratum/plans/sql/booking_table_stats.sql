-- Row count, update-time range and booking-id range: overall ('ALL') and per trimmed, lower-cased status.
SELECT 'ALL' AS status, count(*) AS rows, min(updated) AS min_updated, max(updated) AS max_updated,
       min(booking_id) AS min_booking_id, max(booking_id) AS max_booking_id, count(DISTINCT booking_id) AS distinct_bookings
FROM booking_feed
UNION ALL
SELECT lower(trim(status)), count(*), min(updated), max(updated), min(booking_id), max(booking_id), count(DISTINCT booking_id)
FROM booking_feed GROUP BY lower(trim(status))
