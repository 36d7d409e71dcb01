WITH slow AS (SELECT DISTINCT TraceId FROM otel_traces WHERE ServiceName = 'checkout' AND TraceId <> ''
              AND SpanName = 'oteldemo.CheckoutService/PlaceOrder' AND Duration > 300000000)
SELECT DISTINCT ON (TraceId, SpanId) TraceId, TimestampNs AS ts_ns, 'span' AS signal, SpanId, ServiceName, SpanName AS text,
       StatusCode AS status, Duration AS duration_ns
FROM otel_traces WHERE TraceId IN (SELECT TraceId FROM slow)
UNION ALL
SELECT TraceId, TimestampNs, 'log', SpanId, ServiceName, Body, SeverityText, NULL
FROM otel_logs WHERE TraceId IN (SELECT TraceId FROM slow)
