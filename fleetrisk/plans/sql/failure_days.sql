-- One row per machine, failed component and date.
WITH clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
failure_days AS (
    SELECT DISTINCT machineID, failure AS comp, CAST(datetime AS DATE) AS date, TRUE AS component_failure
    FROM clean_failures WHERE failure IS NOT NULL
)
SELECT machineID, comp, date, component_failure FROM failure_days
