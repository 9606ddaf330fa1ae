-- Thirty shared equal-width bins of maintenance interval length per failure flag.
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
b AS (SELECT CAST(min(time_between_maintenance) AS DOUBLE) AS lo, CAST(max(time_between_maintenance) AS DOUBLE) AS hi FROM intervals),
binned AS (SELECT fail_flag, least(greatest(CAST(floor((time_between_maintenance - lo) * 30 / (hi - lo)) AS INTEGER) + 1, 1), 30) AS bin FROM intervals, b),
grid AS (SELECT CAST(i AS INTEGER) AS bin, CAST(f AS INTEGER) AS fail_flag, lo + (i - 1) * (hi - lo) / 30 AS lower, CASE WHEN i = 30 THEN hi ELSE lo + i * (hi - lo) / 30 END AS upper FROM b, range(1, 31) r(i), (VALUES (0), (1)) v(f))
SELECT g.bin, g.fail_flag, g.lower, g.upper, count(x.bin) AS count
FROM grid g LEFT JOIN binned x ON x.bin = g.bin AND x.fail_flag = g.fail_flag
GROUP BY g.bin, g.fail_flag, g.lower, g.upper
