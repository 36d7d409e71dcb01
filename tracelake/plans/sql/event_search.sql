SELECT 'failed_orders' AS search, TimestampNs AS ts_ns,
       MAP {'SpanName': SpanName, 'Duration': Duration::VARCHAR,
            'SpanAttributes[''app.order.id'']': SpanAttributes['app.order.id']} AS fields
FROM otel_traces WHERE ServiceName = 'checkout' AND StatusCode = 'STATUS_CODE_ERROR' AND Duration > 100000000
UNION ALL
SELECT 'broken_pages', TimestampNs,
       MAP {'LogAttributes[''remote_addr'']': LogAttributes['remote_addr'], 'LogAttributes[''request'']': LogAttributes['request']}
FROM otel_logs WHERE ServiceName = 'nginx-demo' AND starts_with(LogAttributes['status'], '5')
  AND coalesce(NOT contains(LogAttributes['http_user_agent'], 'crawler'), TRUE)
