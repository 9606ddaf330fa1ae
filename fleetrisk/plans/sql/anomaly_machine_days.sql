-- Machine-days with at least one anomalous sensor mean.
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
),
clean_errors AS (
    SELECT DISTINCT datetime, machineID, errorID FROM errors
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
clean_maintenance AS (
    SELECT DISTINCT datetime, machineID, comp FROM maintenance
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
clean_failures AS (
    SELECT DISTINCT datetime, machineID, failure FROM failures
    WHERE datetime IS NOT NULL AND machineID IS NOT NULL
),
event_rows AS (
    SELECT machineID, CAST(datetime AS DATE) AS date, errorID AS flag FROM clean_errors
    UNION ALL
    SELECT machineID, CAST(datetime AS DATE) AS date, comp AS flag FROM clean_maintenance
    UNION ALL
    SELECT machineID, CAST(datetime AS DATE) AS date, failure || '_failure' AS flag FROM clean_failures
),
event_flags AS (
    SELECT machineID, date,
           max(CASE WHEN flag = 'error1' THEN 1 ELSE 0 END) AS error1,
           max(CASE WHEN flag = 'error2' THEN 1 ELSE 0 END) AS error2,
           max(CASE WHEN flag = 'error3' THEN 1 ELSE 0 END) AS error3,
           max(CASE WHEN flag = 'error4' THEN 1 ELSE 0 END) AS error4,
           max(CASE WHEN flag = 'error5' THEN 1 ELSE 0 END) AS error5,
           max(CASE WHEN flag = 'comp1' THEN 1 ELSE 0 END) AS comp1,
           max(CASE WHEN flag = 'comp2' THEN 1 ELSE 0 END) AS comp2,
           max(CASE WHEN flag = 'comp3' THEN 1 ELSE 0 END) AS comp3,
           max(CASE WHEN flag = 'comp4' THEN 1 ELSE 0 END) AS comp4,
           max(CASE WHEN flag = 'comp1_failure' THEN 1 ELSE 0 END) AS comp1_failure,
           max(CASE WHEN flag = 'comp2_failure' THEN 1 ELSE 0 END) AS comp2_failure,
           max(CASE WHEN flag = 'comp3_failure' THEN 1 ELSE 0 END) AS comp3_failure,
           max(CASE WHEN flag = 'comp4_failure' THEN 1 ELSE 0 END) AS comp4_failure
    FROM event_rows
    GROUP BY machineID, date
),
timeline AS (
    SELECT m.machineID, m.date,
           coalesce(m.mean_daily_voltage, 0.0) AS mean_daily_voltage,
           coalesce(m.mean_daily_rotation, 0.0) AS mean_daily_rotation,
           coalesce(m.mean_daily_pressure, 0.0) AS mean_daily_pressure,
           coalesce(m.mean_daily_vibration, 0.0) AS mean_daily_vibration,
           CAST(coalesce(f.error1, 0) AS INTEGER) AS error1,
           CAST(coalesce(f.error2, 0) AS INTEGER) AS error2,
           CAST(coalesce(f.error3, 0) AS INTEGER) AS error3,
           CAST(coalesce(f.error4, 0) AS INTEGER) AS error4,
           CAST(coalesce(f.error5, 0) AS INTEGER) AS error5,
           CAST(coalesce(f.comp1, 0) AS INTEGER) AS comp1,
           CAST(coalesce(f.comp2, 0) AS INTEGER) AS comp2,
           CAST(coalesce(f.comp3, 0) AS INTEGER) AS comp3,
           CAST(coalesce(f.comp4, 0) AS INTEGER) AS comp4,
           CAST(coalesce(f.comp1_failure, 0) AS INTEGER) AS comp1_failure,
           CAST(coalesce(f.comp2_failure, 0) AS INTEGER) AS comp2_failure,
           CAST(coalesce(f.comp3_failure, 0) AS INTEGER) AS comp3_failure,
           CAST(coalesce(f.comp4_failure, 0) AS INTEGER) AS comp4_failure
    FROM sensor_means m
    LEFT JOIN event_flags f ON f.machineID = m.machineID AND f.date = m.date
),
rolling_raw AS (
    SELECT *,
           avg(mean_daily_voltage) OVER w21 AS rolling_avg_21d_mean_daily_voltage,
           avg(mean_daily_rotation) OVER w21 AS rolling_avg_21d_mean_daily_rotation,
           avg(mean_daily_pressure) OVER w21 AS rolling_avg_21d_mean_daily_pressure,
           avg(mean_daily_vibration) OVER w21 AS rolling_avg_21d_mean_daily_vibration,
           stddev_samp(mean_daily_voltage) OVER w21 AS raw_std_mean_daily_voltage,
           stddev_samp(mean_daily_rotation) OVER w21 AS raw_std_mean_daily_rotation,
           stddev_samp(mean_daily_pressure) OVER w21 AS raw_std_mean_daily_pressure,
           stddev_samp(mean_daily_vibration) OVER w21 AS raw_std_mean_daily_vibration
    FROM timeline
    WINDOW w21 AS (PARTITION BY machineID ORDER BY date RANGE BETWEEN INTERVAL 20 DAYS PRECEDING AND CURRENT ROW)
),
rolling AS (
    SELECT *,
           first_value(raw_std_mean_daily_voltage IGNORE NULLS) OVER later AS rolling_std_21d_mean_daily_voltage,
           first_value(raw_std_mean_daily_rotation IGNORE NULLS) OVER later AS rolling_std_21d_mean_daily_rotation,
           first_value(raw_std_mean_daily_pressure IGNORE NULLS) OVER later AS rolling_std_21d_mean_daily_pressure,
           first_value(raw_std_mean_daily_vibration IGNORE NULLS) OVER later AS rolling_std_21d_mean_daily_vibration
    FROM rolling_raw
    WINDOW later AS (PARTITION BY machineID ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
zscores AS (
    SELECT *,
           CASE WHEN rolling_std_21d_mean_daily_voltage = 0 THEN NULL ELSE (mean_daily_voltage - rolling_avg_21d_mean_daily_voltage) / rolling_std_21d_mean_daily_voltage END AS zscore_21d_mean_daily_voltage,
           CASE WHEN rolling_std_21d_mean_daily_rotation = 0 THEN NULL ELSE (mean_daily_rotation - rolling_avg_21d_mean_daily_rotation) / rolling_std_21d_mean_daily_rotation END AS zscore_21d_mean_daily_rotation,
           CASE WHEN rolling_std_21d_mean_daily_pressure = 0 THEN NULL ELSE (mean_daily_pressure - rolling_avg_21d_mean_daily_pressure) / rolling_std_21d_mean_daily_pressure END AS zscore_21d_mean_daily_pressure,
           CASE WHEN rolling_std_21d_mean_daily_vibration = 0 THEN NULL ELSE (mean_daily_vibration - rolling_avg_21d_mean_daily_vibration) / rolling_std_21d_mean_daily_vibration END AS zscore_21d_mean_daily_vibration
    FROM rolling
),
anomalies AS (
    SELECT *,
           CASE WHEN abs(zscore_21d_mean_daily_voltage) >= 2.3 THEN 1 ELSE 0 END AS anomaly_flag_21d_mean_daily_voltage,
           CASE WHEN abs(zscore_21d_mean_daily_rotation) >= 2.3 THEN 1 ELSE 0 END AS anomaly_flag_21d_mean_daily_rotation,
           CASE WHEN abs(zscore_21d_mean_daily_pressure) >= 2.3 THEN 1 ELSE 0 END AS anomaly_flag_21d_mean_daily_pressure,
           CASE WHEN abs(zscore_21d_mean_daily_vibration) >= 2.3 THEN 1 ELSE 0 END AS anomaly_flag_21d_mean_daily_vibration
    FROM zscores
)
SELECT machineID, date,
       anomaly_flag_21d_mean_daily_voltage,
       anomaly_flag_21d_mean_daily_rotation,
       anomaly_flag_21d_mean_daily_pressure,
       anomaly_flag_21d_mean_daily_vibration,
       zscore_21d_mean_daily_voltage,
       zscore_21d_mean_daily_rotation,
       zscore_21d_mean_daily_pressure,
       zscore_21d_mean_daily_vibration
FROM anomalies
WHERE anomaly_flag_21d_mean_daily_voltage = 1 OR anomaly_flag_21d_mean_daily_rotation = 1 OR anomaly_flag_21d_mean_daily_pressure = 1 OR anomaly_flag_21d_mean_daily_vibration = 1
