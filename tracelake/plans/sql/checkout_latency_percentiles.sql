SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, quantile_cont(Duration, 0.5) AS p50_ns,
       quantile_cont(Duration, 0.95) AS p95_ns, quantile_cont(Duration, 0.99) AS p99_ns
FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder'
GROUP BY 1
