-- First and last timestamp and date of each log and the last rankable date.
SELECT 'telemetry' AS table_name, min(datetime) AS first_time, max(datetime) AS last_time,
       CAST(min(datetime) AS DATE) AS first_date, CAST(max(datetime) AS DATE) AS last_date,
       CAST(max(datetime) AS DATE) - 1 AS last_rank_date
FROM telemetry
UNION ALL
SELECT 'errors' AS table_name, min(datetime) AS first_time, max(datetime) AS last_time,
       CAST(min(datetime) AS DATE) AS first_date, CAST(max(datetime) AS DATE) AS last_date,
       CAST(max(datetime) AS DATE) - 1 AS last_rank_date
FROM errors
UNION ALL
SELECT 'maintenance' AS table_name, min(datetime) AS first_time, max(datetime) AS last_time,
       CAST(min(datetime) AS DATE) AS first_date, CAST(max(datetime) AS DATE) AS last_date,
       CAST(max(datetime) AS DATE) - 1 AS last_rank_date
FROM maintenance
UNION ALL
SELECT 'failures' AS table_name, min(datetime) AS first_time, max(datetime) AS last_time,
       CAST(min(datetime) AS DATE) AS first_date, CAST(max(datetime) AS DATE) AS last_date,
       CAST(max(datetime) AS DATE) - 1 AS last_rank_date
FROM failures
