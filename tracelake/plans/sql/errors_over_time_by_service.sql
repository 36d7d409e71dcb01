SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, 'logs' AS signal, CAST(count(*) AS BIGINT) AS errors
FROM otel_logs WHERE lower(SeverityText) = 'error' GROUP BY 1, 2
UNION ALL
SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, 'traces' AS signal, CAST(count(*) AS BIGINT) AS errors
FROM otel_traces WHERE StatusCode = 'STATUS_CODE_ERROR' GROUP BY 1, 2
