SELECT CAST(row_number() OVER (ORDER BY TimestampNs DESC, ServiceName, Body) AS INTEGER) AS rank,
       make_timestamp(epoch_us("Timestamp")) AS "Timestamp", ServiceName, SeverityText, Body, TraceId
FROM otel_logs WHERE contains(Body, 'connection refused')
ORDER BY TimestampNs DESC, ServiceName, Body LIMIT 200
