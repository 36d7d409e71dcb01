SELECT CAST(row_number() OVER (ORDER BY TimestampNs DESC, ServiceName, Body) AS INTEGER) AS rank,
       make_timestamp(epoch_us("Timestamp")) AS "Timestamp", TimestampNs, ServiceName, SeverityText, Body, TraceId
FROM otel_logs WHERE lower(SeverityText) = 'error'
ORDER BY TimestampNs DESC, ServiceName, Body LIMIT 100
