SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5'))) AS BIGINT) AS errors, avg(CASE WHEN regexp_full_match(LogAttributes['upstream_response_time'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(LogAttributes['upstream_response_time'] AS DOUBLE) END) AS avg_upstream_s
FROM otel_logs WHERE ServiceName = 'nginx-demo'
GROUP BY 1
