-- Batch rows (loaded from 2025-01-01) whose booking is stored (current version of earlier rows): duplicate or updated.
WITH stored AS (
  SELECT * FROM (SELECT * FROM booking_feed WHERE loaded < TIMESTAMP '2025-01-01 00:00:00')
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated DESC NULLS LAST, loaded DESC NULLS LAST,
          staff_id DESC NULLS LAST, worker_id DESC NULLS LAST, status DESC NULLS LAST,
          employee_id DESC NULLS LAST, job_id DESC NULLS LAST, job_code DESC NULLS LAST,
          client_code DESC NULLS LAST, office_code DESC NULLS LAST, start_ts DESC NULLS LAST,
          end_ts DESC NULLS LAST, loading DESC NULLS LAST) = 1
), cmp AS (
  SELECT b.booking_id, b.updated, b.loaded, concat_ws(',',
    CASE WHEN b.employee_id IS DISTINCT FROM s.employee_id THEN 'employee_id' END,
    CASE WHEN b.worker_id IS DISTINCT FROM s.worker_id THEN 'worker_id' END,
    CASE WHEN b.staff_id IS DISTINCT FROM s.staff_id THEN 'staff_id' END,
    CASE WHEN b.job_id IS DISTINCT FROM s.job_id THEN 'job_id' END,
    CASE WHEN b.job_code IS DISTINCT FROM s.job_code THEN 'job_code' END,
    CASE WHEN b.client_code IS DISTINCT FROM s.client_code THEN 'client_code' END,
    CASE WHEN b.office_code IS DISTINCT FROM s.office_code THEN 'office_code' END,
    CASE WHEN b.start_ts IS DISTINCT FROM s.start_ts THEN 'start_ts' END,
    CASE WHEN b.end_ts IS DISTINCT FROM s.end_ts THEN 'end_ts' END,
    CASE WHEN b.loading IS DISTINCT FROM s.loading THEN 'loading' END,
    CASE WHEN b.status IS DISTINCT FROM s.status THEN 'status' END) AS changed_fields
  FROM booking_feed b JOIN stored s ON b.booking_id = s.booking_id
  WHERE b.loaded >= TIMESTAMP '2025-01-01 00:00:00')
SELECT booking_id, updated, loaded, CASE WHEN changed_fields = '' THEN 'duplicate' ELSE 'updated' END AS class,
       changed_fields
FROM cmp
