-- Distinct (employee_id, job_id, staff_id); NULL equals NULL.
SELECT DISTINCT employee_id, job_id, staff_id FROM booking_feed
