SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, CAST(count(*) AS BIGINT) AS errors
FROM otel_logs WHERE ServiceName IN ('payment', 'cart', 'shipping', 'currency') AND lower(SeverityText) = 'error'
GROUP BY 1, 2
