WITH g AS (SELECT ServiceName, SpanName, CAST(count(*) AS BIGINT) AS span_count, avg(Duration) AS avg_duration_ns
           FROM otel_traces GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY span_count DESC, ServiceName, SpanName) AS INTEGER) AS rank,
       ServiceName, SpanName, span_count, avg_duration_ns
FROM g ORDER BY span_count DESC, ServiceName, SpanName LIMIT 10
