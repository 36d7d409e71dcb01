SELECT ServiceName, CAST(count(*) AS BIGINT) AS span_count, round(avg(Duration) / 1e6, 2) AS avg_latency_ms,
       round(quantile_cont(Duration, 0.95) / 1e6, 2) AS p95_latency_ms
FROM otel_traces GROUP BY ServiceName
ORDER BY span_count DESC, ServiceName
