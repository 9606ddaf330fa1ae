-- Presence flags of error1..error5 per machine and date.
WITH clean_errors AS (
    SELECT DISTINCT datetime, machineID, errorID FROM errors
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
)
SELECT machineID, CAST(datetime AS DATE) AS date,
       max(CASE WHEN errorID = 'error1' THEN 1 ELSE 0 END) AS error1,
       max(CASE WHEN errorID = 'error2' THEN 1 ELSE 0 END) AS error2,
       max(CASE WHEN errorID = 'error3' THEN 1 ELSE 0 END) AS error3,
       max(CASE WHEN errorID = 'error4' THEN 1 ELSE 0 END) AS error4,
       max(CASE WHEN errorID = 'error5' THEN 1 ELSE 0 END) AS error5
FROM clean_errors WHERE errorID IN ('error1', 'error2', 'error3', 'error4', 'error5')
GROUP BY machineID, CAST(datetime AS DATE)
