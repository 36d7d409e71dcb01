WITH o AS (SELECT ServiceName, CAST(count(*) AS BIGINT) AS requests, avg(Duration) AS avg_duration_ns,
       quantile_cont(Duration, 0.99) AS p99_duration_ns,
       CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS errors
FROM otel_traces GROUP BY ServiceName),
t AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, SpanName, CAST(count(*) AS BIGINT) AS span_count,
       avg(Duration) AS avg_duration_ns
FROM otel_traces GROUP BY 1, 2, 3),
p AS (WITH g AS (SELECT ServiceName, SpanName, CAST(count(*) AS BIGINT) AS span_count, avg(Duration) AS avg_duration_ns
           FROM otel_traces GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY span_count DESC, ServiceName, SpanName) AS INTEGER) AS rank,
       ServiceName, SpanName, span_count, avg_duration_ns
FROM g ORDER BY span_count DESC, ServiceName, SpanName LIMIT 10)
SELECT 'service_overview' AS tile, 'requests' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, ServiceName AS group_value, CAST(requests AS DOUBLE) AS value FROM o
UNION ALL SELECT 'service_overview', 'avg_duration_ns', NULL, ServiceName, avg_duration_ns FROM o
UNION ALL SELECT 'service_overview', 'p99_duration_ns', NULL, ServiceName, p99_duration_ns FROM o
UNION ALL SELECT 'service_overview', 'errors', NULL, ServiceName, CAST(errors AS DOUBLE) FROM o
UNION ALL SELECT 'service_operations_over_time', 'span_count', bucket_start, ServiceName || '/' || SpanName, CAST(span_count AS DOUBLE) FROM t
UNION ALL SELECT 'service_operations_over_time', 'avg_duration_ns', bucket_start, ServiceName || '/' || SpanName, avg_duration_ns FROM t
UNION ALL SELECT 'top_operations', 'span_count', NULL, ServiceName || '/' || SpanName, CAST(span_count AS DOUBLE) FROM p
UNION ALL SELECT 'top_operations', 'avg_duration_ns', NULL, ServiceName || '/' || SpanName, avg_duration_ns FROM p
