-- Count and percent of failure rows per failed component.
WITH clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
)
SELECT failure, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM clean_failures) AS percent
FROM clean_failures GROUP BY failure
