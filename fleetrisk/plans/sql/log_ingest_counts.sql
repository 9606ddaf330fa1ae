-- Rows read, repeated, quarantined and kept per log.
SELECT 'telemetry' AS table_name,
       (SELECT count(*) FROM telemetry) AS rows_in,
       (SELECT count(*) FROM telemetry WHERE machineID IS NOT NULL AND datetime IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration FROM telemetry WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM telemetry WHERE NOT (machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, CASE WHEN isnan(volt) THEN NULL ELSE volt END AS volt, CASE WHEN isnan(rotate) THEN NULL ELSE rotate END AS rotate, CASE WHEN isnan(pressure) THEN NULL ELSE pressure END AS pressure, CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration FROM telemetry WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_out
UNION ALL
SELECT 'errors' AS table_name,
       (SELECT count(*) FROM errors) AS rows_in,
       (SELECT count(*) FROM errors WHERE machineID IS NOT NULL AND datetime IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, errorID FROM errors WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM errors WHERE NOT (machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, errorID FROM errors WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_out
UNION ALL
SELECT 'maintenance' AS table_name,
       (SELECT count(*) FROM maintenance) AS rows_in,
       (SELECT count(*) FROM maintenance WHERE machineID IS NOT NULL AND datetime IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, comp FROM maintenance WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM maintenance WHERE NOT (machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, comp FROM maintenance WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_out
UNION ALL
SELECT 'failures' AS table_name,
       (SELECT count(*) FROM failures) AS rows_in,
       (SELECT count(*) FROM failures WHERE machineID IS NOT NULL AND datetime IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, failure FROM failures WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM failures WHERE NOT (machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT datetime, machineID, failure FROM failures WHERE machineID IS NOT NULL AND datetime IS NOT NULL)) AS rows_out
UNION ALL
SELECT 'machines' AS table_name,
       (SELECT count(*) FROM machines) AS rows_in,
       (SELECT count(*) FROM machines WHERE machineID IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT machineID, model, age FROM machines WHERE machineID IS NOT NULL)) AS rows_repeated,
       (SELECT count(*) FROM machines WHERE NOT (machineID IS NOT NULL)) AS rows_quarantined,
       (SELECT count(*) FROM (SELECT DISTINCT machineID, model, age FROM machines WHERE machineID IS NOT NULL)) AS rows_out
