SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, avg(Duration) AS avg_duration_ns
FROM otel_traces WHERE ServiceName IN ('payment', 'cart', 'shipping', 'currency')
GROUP BY 1, 2
