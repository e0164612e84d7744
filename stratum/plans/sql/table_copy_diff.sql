-- Directory rows that only one of the two copies holds.
WITH copy AS (SELECT StaffID AS staff_id, CountryCode AS country_code, LeavingDate AS term_date, FullName AS staff_name,
                     JobTitle AS job_title, HasLeft AS term_flag FROM renamed_copies),
     own AS (SELECT staff_id, country_code, term_date, staff_name, job_title, term_flag FROM staff_directory)
SELECT 'left_only' AS side, * FROM (SELECT * FROM own EXCEPT SELECT * FROM copy)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM copy EXCEPT SELECT * FROM own)
