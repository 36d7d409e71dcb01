SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, CAST(count(*) AS BIGINT) AS all_spans,
       CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE ServiceName = 'checkout') AS BIGINT) AS checkout_spans,
       quantile_cont(Duration, 0.99) FILTER (WHERE ServiceName = 'frontend') AS frontend_p99_ns
FROM otel_traces GROUP BY 1
