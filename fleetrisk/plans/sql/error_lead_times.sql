-- Per failure, whole days since each error code last fired on the machine
-- (errors at the failure instant count; null when the code never fired before).
WITH clean_failures AS (
    SELECT DISTINCT machineID, datetime, failure FROM failures
    WHERE machineID IS NOT NULL AND datetime IS NOT NULL
),
clean_errors AS (
    SELECT DISTINCT machineID, datetime, errorID FROM errors
    WHERE machineID IS NOT NULL AND datetime IS NOT NULL
),
last_errors AS (
    SELECT f.machineID, f.datetime, f.failure,
           max(CASE WHEN e.errorID = 'error1' THEN e.datetime END) AS last_error1,
           max(CASE WHEN e.errorID = 'error2' THEN e.datetime END) AS last_error2,
           max(CASE WHEN e.errorID = 'error3' THEN e.datetime END) AS last_error3,
           max(CASE WHEN e.errorID = 'error4' THEN e.datetime END) AS last_error4,
           max(CASE WHEN e.errorID = 'error5' THEN e.datetime END) AS last_error5
    FROM clean_failures f
    LEFT JOIN clean_errors e ON e.machineID = f.machineID AND e.datetime <= f.datetime
    GROUP BY f.machineID, f.datetime, f.failure
)
SELECT machineID, datetime, failure,
       date_sub('day', last_error1, datetime) AS days_since_error1,
       date_sub('day', last_error2, datetime) AS days_since_error2,
       date_sub('day', last_error3, datetime) AS days_since_error3,
       date_sub('day', last_error4, datetime) AS days_since_error4,
       date_sub('day', last_error5, datetime) AS days_since_error5
FROM last_errors
