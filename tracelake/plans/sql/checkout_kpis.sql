SELECT (SELECT CAST(count(*) AS BIGINT) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS total_checkouts,
       (SELECT avg(Duration) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS avg_latency_ns,
       (SELECT quantile_cont(Duration, 0.95) FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder') AS p95_latency_ns,
       (SELECT CAST(count(*) AS BIGINT) FROM otel_logs WHERE ServiceName = 'checkout' AND lower(SeverityText) = 'error') AS errors
