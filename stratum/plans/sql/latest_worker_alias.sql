-- Per worker, the distinct alias rows at its newest update time, with how many are tied.
WITH d AS (SELECT DISTINCT worker_id, staff_id, update_time FROM staff_alias),
t AS (SELECT *, max(update_time) OVER (PARTITION BY worker_id) AS mt FROM d)
SELECT worker_id, staff_id, update_time, count(*) OVER (PARTITION BY worker_id) AS tied FROM t WHERE update_time = mt
