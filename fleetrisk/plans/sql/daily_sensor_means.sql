-- Mean of each sensor per machine and calendar date.
WITH clean_telemetry AS (
    SELECT DISTINCT datetime, machineID,
           CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt,
           CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate,
           CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure,
           CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
    FROM telemetry
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
sensor_means AS (
    SELECT machineID, CAST(datetime AS DATE) AS date,
           avg(volt) AS mean_daily_voltage,
           avg(rotate) AS mean_daily_rotation,
           avg(pressure) AS mean_daily_pressure,
           avg(vibration) AS mean_daily_vibration
    FROM clean_telemetry
    GROUP BY machineID, CAST(datetime AS DATE)
)
SELECT * FROM sensor_means
