-- Numbered component replacements with install and end dates.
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
)
SELECT * FROM instances
