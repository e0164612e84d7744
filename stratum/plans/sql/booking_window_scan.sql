-- Rows starting in the 730 days before 2025-06-30, the end day included.
SELECT booking_id, staff_id, job_id, start_ts, end_ts, status, updated FROM booking_feed
WHERE start_ts >= TIMESTAMP '2023-07-01 00:00:00' AND start_ts < TIMESTAMP '2025-07-01 00:00:00'
