-- Replacements flagged 1 when a failure has the same time, machine and component, else null.
WITH clean_maintenance AS (
    SELECT DISTINCT datetime, machineID, comp FROM maintenance
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
flagged_maintenance AS (
    SELECT m.datetime, m.machineID, m.comp, f.fail_flag
    FROM clean_maintenance m
    LEFT JOIN (SELECT DISTINCT datetime, machineID, failure AS comp, 1 AS fail_flag FROM clean_failures) f
      ON f.datetime = m.datetime AND f.machineID = m.machineID AND f.comp = m.comp
)
SELECT datetime, machineID, comp, fail_flag FROM flagged_maintenance
