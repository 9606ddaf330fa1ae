-- Box statistics of failure gaps by component and maintenance intervals by outcome.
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
gaps AS (
    SELECT 'time_between_failures' AS measure, failure AS category, CAST(date_sub('day', datetime, nxt) AS DOUBLE) AS value
    FROM (SELECT *, lead(datetime) OVER (PARTITION BY machineID, failure ORDER BY datetime) AS nxt FROM clean_failures)
    WHERE nxt IS NOT NULL AND failure IS NOT NULL
    UNION ALL
    SELECT 'time_between_maintenance', CAST(fail_flag AS VARCHAR), CAST(time_between_maintenance AS DOUBLE) FROM intervals
),
q AS (SELECT measure, category, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM gaps GROUP BY measure, category)
SELECT q.measure, q.category, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN g.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN g.value END) AS whisker_low,
       max(CASE WHEN g.value >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN g.value END) AS whisker_high,
       sum(CASE WHEN g.value < q.q1 - 1.5 * (q.q3 - q.q1) OR g.value > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS n_outliers
FROM q JOIN gaps g ON g.measure = q.measure AND g.category = q.category
GROUP BY q.measure, q.category, q.n, q.q1, q.median, q.q3
