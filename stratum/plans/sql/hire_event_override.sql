-- Staff events; hires are active and have no end.
SELECT event_id, worker_id, event_reason, CASE WHEN hired THEN 'True' ELSE status END AS status, effective_date,
       CASE WHEN hired THEN '1/1/0001 12:00:00 AM' ELSE end_date END AS end_date, loaded
FROM (SELECT *, event_reason IN ('Hire', 'Rehire', 'Add International Assignment', 'Start Contingent Worker') AS hired
      FROM hr_events)
