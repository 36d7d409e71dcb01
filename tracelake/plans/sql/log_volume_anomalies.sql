WITH hours AS (SELECT ServiceName, date_trunc('hour', Timestamp) AS h, count(*) AS n FROM log_history
               WHERE Timestamp >= '2026-02-02' AND Timestamp < '2026-03-09' GROUP BY ALL),
grid AS (SELECT ServiceName, unnest(generate_series(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-08 23:00', INTERVAL 1 HOUR)) AS hour_start
         FROM (SELECT DISTINCT ServiceName FROM hours)),
weeks AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS back FROM grid),
counts AS (SELECT w.ServiceName, hour_start, back, coalesce(n, 0) AS n FROM weeks w LEFT JOIN hours
           ON hours.ServiceName = w.ServiceName AND h = hour_start - back * INTERVAL 7 DAY),
scored AS (SELECT ServiceName, hour_start, CAST(sum(n) FILTER (WHERE back = 0) AS BIGINT) AS logs,
                  avg(n) FILTER (WHERE back > 0) AS expected,
                  greatest(stddev_pop(n) FILTER (WHERE back > 0), sqrt(avg(n) FILTER (WHERE back > 0)), 1) AS spread
           FROM counts GROUP BY ALL)
SELECT *, (logs - expected) / spread AS score,
       CASE WHEN round((logs - expected) / spread, 6) > 3 THEN 'high'
            WHEN round((logs - expected) / spread, 6) < -3 THEN 'low' ELSE 'normal' END AS flag
FROM scored
