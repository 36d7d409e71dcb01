SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, SpanName, CAST(count(*) AS BIGINT) AS span_count,
       avg(Duration) AS avg_duration_ns
FROM otel_traces GROUP BY 1, 2, 3
