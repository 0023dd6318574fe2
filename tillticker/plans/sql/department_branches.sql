-- Coffee and electronics branches by department ignoring case.
SELECT record_offset,
       CASE WHEN lower(department) = 'coffee' THEN 'coffee' ELSE 'electronics' END AS branch, department
FROM purchase_log WHERE lower(department) IN ('coffee', 'electronics')
