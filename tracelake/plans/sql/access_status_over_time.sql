SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, LogAttributes['status'] AS status, CAST(count(*) AS BIGINT) AS requests
FROM otel_logs WHERE ServiceName = 'nginx-demo'
GROUP BY 1, 2
