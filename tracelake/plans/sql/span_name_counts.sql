SELECT SpanName, CAST(count(*) AS BIGINT) AS cnt FROM otel_traces WHERE ServiceName = 'checkout' GROUP BY SpanName
