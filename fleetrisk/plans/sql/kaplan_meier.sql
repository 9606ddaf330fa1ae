-- Product-limit survival of maintenance intervals per machine model.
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
intervals AS (
SELECT i.datetime, i.machineID, i.comp, i.fail_flag, i.next_replace_time, i.time_between_maintenance, r.model, r.age
FROM (
    SELECT datetime, machineID, comp, fail_flag, next_replace_time,
           date_sub('day', datetime, next_replace_time) AS time_between_maintenance
    FROM (
        SELECT datetime, machineID, comp,
               CAST(coalesce(lead(fail_flag) OVER w, 0) AS INTEGER) AS fail_flag,
               lead(datetime) OVER w AS next_replace_time
        FROM flagged_maintenance
        WINDOW w AS (PARTITION BY machineID, comp ORDER BY datetime)
    )
) i
JOIN clean_machines r ON r.machineID = i.machineID
WHERE i.time_between_maintenance > 0
),
durations AS (SELECT model, time_between_maintenance AS t, fail_flag AS observed FROM intervals),
counts AS (SELECT model, t, count(*) AS n_rows, sum(CASE WHEN observed = 1 THEN 1 ELSE 0 END) AS events FROM durations GROUP BY model, t),
risk AS (SELECT model, t, CAST(sum(n_rows) OVER (PARTITION BY model ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS at_risk,
       CAST(events AS BIGINT) AS events, CAST(n_rows - events AS BIGINT) AS censored FROM counts)
SELECT model, t, at_risk, events, censored,
       product(1.0 - events / at_risk) OVER (PARTITION BY model ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM risk
