-- The instance-day panel with failure flag and day clock.
WITH clean_maintenance AS (
    SELECT DISTINCT datetime, machineID, comp FROM maintenance
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
clean_telemetry AS (
    SELECT DISTINCT datetime, machineID,
           CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
           CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
           CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
           CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
    FROM telemetry
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
instances AS (
    SELECT machineID, comp,
           CAST(n AS VARCHAR) AS component_instance,
           CAST(machineID AS VARCHAR) || '-' || comp || '-' || CAST(n AS VARCHAR) AS component_instance_id,
           datetime AS replace_time,
           CAST(datetime AS DATE) AS start_date,
           coalesce(CAST(next_time AS DATE), (SELECT max(CAST(datetime AS DATE)) FROM clean_telemetry)) AS end_date
    FROM (
        SELECT *, row_number() OVER (PARTITION BY machineID, comp ORDER BY datetime) AS n,
               lead(datetime) OVER (PARTITION BY machineID, comp ORDER BY datetime) AS next_time
        FROM (SELECT DISTINCT datetime, machineID, comp FROM clean_maintenance WHERE comp IS NOT NULL)
    )
),
instance_days AS (
    SELECT machineID, comp, component_instance, component_instance_id, start_date,
           CAST(unnest(generate_series(CAST(start_date + 1 AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
    FROM instances
    WHERE end_date > start_date
),
clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
failure_days AS (
    SELECT DISTINCT machineID, failure AS comp, CAST(datetime AS DATE) AS date, TRUE AS component_failure
    FROM clean_failures WHERE failure IS NOT NULL
),
panel AS (
    SELECT d.machineID, d.comp, d.component_instance, d.component_instance_id, d.date,
           f.component_failure IS NOT NULL AS component_failure,
           CAST(d.date - min(d.date) OVER (PARTITION BY d.component_instance_id) AS INTEGER) AS start,
           CAST(d.date - min(d.date) OVER (PARTITION BY d.component_instance_id) + 1 AS INTEGER) AS "end"
    FROM instance_days d
    LEFT JOIN failure_days f ON f.machineID = d.machineID AND f.comp = d.comp AND f.date = d.date
)
SELECT * FROM panel
