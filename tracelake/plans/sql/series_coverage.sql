SELECT 'checkout_errors' AS filter_name, CAST(count(*) AS BIGINT) AS matches, make_timestamp(epoch_us(min("Timestamp"))) AS first_ts,
       make_timestamp(epoch_us(max("Timestamp"))) AS last_ts, count(*) = 0 AS empty FROM otel_logs WHERE ServiceName = 'checkout' AND lower(SeverityText) = 'error'
UNION ALL
SELECT 'proxy_5xx' AS filter_name, CAST(count(*) AS BIGINT) AS matches, make_timestamp(epoch_us(min("Timestamp"))) AS first_ts,
       make_timestamp(epoch_us(max("Timestamp"))) AS last_ts, count(*) = 0 AS empty FROM otel_logs WHERE ServiceName = 'nginx-demo' AND starts_with(LogAttributes['status'], '5')
UNION ALL
SELECT 'gateway_v3' AS filter_name, CAST(count(*) AS BIGINT) AS matches, make_timestamp(epoch_us(min("Timestamp"))) AS first_ts,
       make_timestamp(epoch_us(max("Timestamp"))) AS last_ts, count(*) = 0 AS empty FROM otel_logs WHERE ServiceName = 'payment-gateway-v3'
