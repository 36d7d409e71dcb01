SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, SpanName, CAST(count(*) AS BIGINT) AS span_count,
       avg(Duration) AS avg_duration_ns
FROM otel_traces WHERE ServiceName = 'checkout'
GROUP BY 1, 2
