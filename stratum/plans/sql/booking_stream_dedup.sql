-- First arrival of every (booking_id, updated).
SELECT booking_id, updated, loaded, status, staff_id FROM booking_feed
QUALIFY row_number() OVER (PARTITION BY booking_id, updated ORDER BY loaded, status NULLS FIRST, staff_id NULLS FIRST) = 1
