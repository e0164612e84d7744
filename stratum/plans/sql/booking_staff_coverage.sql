-- Two-way coverage on the last six characters of the trimmed staff id; NULL ids ignored.
WITH b AS (SELECT DISTINCT right(trim(staff_id), 6) AS k FROM booking_feed WHERE staff_id IS NOT NULL),
d AS (SELECT DISTINCT right(trim(staff_id), 6) AS k FROM staff_directory WHERE staff_id IS NOT NULL)
SELECT 'booking_only' AS side, k AS staff_key FROM b WHERE k NOT IN (SELECT k FROM d)
UNION ALL
SELECT 'directory_only', k FROM d WHERE k NOT IN (SELECT k FROM b)
