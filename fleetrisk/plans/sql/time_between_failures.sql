-- Whole days from each failure to the next of the same machine and component.
WITH clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
)
SELECT datetime, machineID, failure, next_failure_time,
       date_sub('day', datetime, next_failure_time) AS time_between_failures
FROM (SELECT *, lead(datetime) OVER (PARTITION BY machineID, failure ORDER BY datetime) AS next_failure_time
      FROM clean_failures)
WHERE next_failure_time IS NOT NULL AND failure IS NOT NULL
