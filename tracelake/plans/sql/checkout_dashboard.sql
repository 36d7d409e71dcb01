WITH k AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS total_checkouts,
       (SELECT avg(Duration) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS avg_latency_ns,
       (SELECT quantile_cont(Duration, 0.95) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS p95_latency_ns,
       (SELECT CAST(count(*) AS BIGINT) FROM otel_logs WHERE ServiceName = 'checkout' AND lower(SeverityText) = 'error') AS errors),
l AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, quantile_cont(Duration, 0.5) AS p50_ns,
       quantile_cont(Duration, 0.95) AS p95_ns, quantile_cont(Duration, 0.99) AS p99_ns
FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder'
GROUP BY 1),
o AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, SpanName, CAST(count(*) AS BIGINT) AS span_count,
       avg(Duration) AS avg_duration_ns
FROM otel_traces WHERE ServiceName = 'checkout'
GROUP BY 1, 2),
ce AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, CAST(count(*) AS BIGINT) AS errors
FROM otel_logs WHERE ServiceName = 'checkout' AND lower(SeverityText) = 'error'
GROUP BY 1, 2),
bl AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, avg(Duration) AS avg_duration_ns
FROM otel_traces WHERE ServiceName IN ('payment', 'cart', 'shipping', 'currency')
GROUP BY 1, 2),
be AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, CAST(count(*) AS BIGINT) AS errors
FROM otel_logs WHERE ServiceName IN ('payment', 'cart', 'shipping', 'currency') AND lower(SeverityText) = 'error'
GROUP BY 1, 2),
g AS (SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS bucket_start, MetricName, avg(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS avg_value, count(*) AS points
      FROM otel_metrics_gauge WHERE MetricName IN ('container.cpu.utilization', 'redis.memory.used') GROUP BY 1, 2)
SELECT 'checkout_kpis' AS tile, 'total_checkouts' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, CAST(NULL AS VARCHAR) AS group_value, CAST(total_checkouts AS DOUBLE) AS value FROM k
UNION ALL SELECT 'checkout_kpis', 'avg_latency_ns', NULL, NULL, avg_latency_ns FROM k
UNION ALL SELECT 'checkout_kpis', 'p95_latency_ns', NULL, NULL, p95_latency_ns FROM k
UNION ALL SELECT 'checkout_kpis', 'errors', NULL, NULL, CAST(errors AS DOUBLE) FROM k
UNION ALL SELECT 'checkout_latency_percentiles', 'p50_ns', bucket_start, NULL, p50_ns FROM l
UNION ALL SELECT 'checkout_latency_percentiles', 'p95_ns', bucket_start, NULL, p95_ns FROM l
UNION ALL SELECT 'checkout_latency_percentiles', 'p99_ns', bucket_start, NULL, p99_ns FROM l
UNION ALL SELECT 'checkout_operations_over_time', 'span_count', bucket_start, SpanName, CAST(span_count AS DOUBLE) FROM o
UNION ALL SELECT 'checkout_operations_over_time', 'avg_duration_ns', bucket_start, SpanName, avg_duration_ns FROM o
UNION ALL SELECT 'checkout_errors_over_time', 'errors', bucket_start, ServiceName, CAST(errors AS DOUBLE) FROM ce
UNION ALL SELECT 'backend_latency_over_time', 'avg_duration_ns', bucket_start, ServiceName, avg_duration_ns FROM bl
UNION ALL SELECT 'backend_errors_over_time', 'errors', bucket_start, ServiceName, CAST(errors AS DOUBLE) FROM be
UNION ALL SELECT 'gauge_means_over_time', 'avg_value', bucket_start, MetricName, avg_value FROM g
UNION ALL SELECT 'gauge_means_over_time', 'points', bucket_start, MetricName, CAST(points AS DOUBLE) FROM g
