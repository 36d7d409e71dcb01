SELECT ServiceName, CAST(count(*) AS BIGINT) AS requests, avg(Duration) AS avg_duration_ns,
       quantile_cont(Duration, 0.99) AS p99_duration_ns,
       CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS errors
FROM otel_traces GROUP BY ServiceName
