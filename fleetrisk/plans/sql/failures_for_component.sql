-- Failure days of the lowest machine id with a failure and its first component by name.
WITH clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
failure_days AS (
    SELECT DISTINCT machineID, failure AS comp, CAST(datetime AS DATE) AS date, TRUE AS component_failure
    FROM clean_failures WHERE failure IS NOT NULL
),
pick AS (SELECT min(machineID) AS machineID FROM failure_days),
pick_comp AS (SELECT min(comp) AS comp FROM failure_days WHERE machineID = (SELECT machineID FROM pick))
SELECT machineID, comp, date, component_failure FROM failure_days
WHERE machineID = (SELECT machineID FROM pick) AND comp = (SELECT comp FROM pick_comp)
