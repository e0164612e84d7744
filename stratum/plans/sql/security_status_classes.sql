-- Status class of every listed drop row: 3 missing id, 2 inactive, 1 otherwise.
SELECT file_name, ticker_symbol, security_type, security_id, security_status,
       CASE WHEN security_id IS NULL OR security_id = '' THEN 3
            WHEN lower(trim(security_status)) = 'inactive' THEN 2 ELSE 1 END AS status_class
FROM security_drops WHERE sheet <> 'Delisted'
