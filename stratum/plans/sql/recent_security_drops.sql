-- Drops whose file-name time lies in the 5,600 seconds up to 2024-12-11 10:00:00.
WITH s AS (SELECT *, strptime(regexp_extract(file_name, '(\d{14})', 1), '%Y%m%d%H%M%S') AS drop_time FROM security_drops)
SELECT file_name, drop_time, count(*) AS row_count FROM s
WHERE drop_time > TIMESTAMP '2024-12-11 10:00:00' - INTERVAL 5600 SECOND AND drop_time <= TIMESTAMP '2024-12-11 10:00:00'
GROUP BY ALL
