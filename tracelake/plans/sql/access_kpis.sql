SELECT CAST(count(*) AS BIGINT) AS total_requests,
       CAST(count(*) FILTER (WHERE (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5'))) AS BIGINT) AS error_requests,
       avg(CASE WHEN regexp_full_match(LogAttributes['upstream_response_time'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(LogAttributes['upstream_response_time'] AS DOUBLE) END) AS avg_upstream_s,
       CAST(count(DISTINCT LogAttributes['remote_addr']) AS BIGINT) AS unique_client_ips
FROM otel_logs WHERE ServiceName = 'nginx-demo'
