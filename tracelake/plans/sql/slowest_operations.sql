WITH g AS (SELECT ServiceName, SpanName, quantile_cont(Duration, 0.95) AS p95_duration_ns, CAST(count(*) AS BIGINT) AS span_count
           FROM otel_traces GROUP BY 1, 2 HAVING count(*) >= 100)
SELECT CAST(row_number() OVER (ORDER BY p95_duration_ns DESC, ServiceName, SpanName) AS INTEGER) AS rank,
       ServiceName, SpanName, p95_duration_ns, span_count
FROM g ORDER BY p95_duration_ns DESC, ServiceName, SpanName LIMIT 10
