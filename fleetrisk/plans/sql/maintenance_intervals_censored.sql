-- Maintenance intervals with each component's last interval censored at the last telemetry time.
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
),
clean_machines AS (
    SELECT DISTINCT machineID, model, age FROM machines WHERE machineID IS NOT NULL
),
clean_telemetry AS (
    SELECT DISTINCT datetime, machineID,
           CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
           CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
           CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
           CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
    FROM telemetry
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
)
SELECT i.datetime, i.machineID, i.comp, i.fail_flag, i.next_replace_time, i.time_between_maintenance, r.model, r.age
FROM (
    SELECT datetime, machineID, comp, fail_flag, next_replace_time,
           date_sub('day', datetime, next_replace_time) AS time_between_maintenance
    FROM (
        SELECT datetime, machineID, comp,
               CAST(CASE WHEN lead(datetime) OVER w IS NULL THEN 0 ELSE coalesce(lead(fail_flag) OVER w, 0) END AS INTEGER) AS fail_flag,
               coalesce(lead(datetime) OVER w, (SELECT max(datetime) FROM clean_telemetry)) AS next_replace_time
        FROM flagged_maintenance
        WINDOW w AS (PARTITION BY machineID, comp ORDER BY datetime)
    )
) i
JOIN clean_machines r ON r.machineID = i.machineID
WHERE i.time_between_maintenance > 0
