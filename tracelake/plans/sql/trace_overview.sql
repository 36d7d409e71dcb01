SELECT CAST(count(*) AS BIGINT) AS total_spans, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       CAST(count(DISTINCT SpanName) AS BIGINT) AS span_names, make_timestamp(epoch_us(min("Timestamp"))) AS earliest,
       make_timestamp(epoch_us(max("Timestamp"))) AS latest
FROM otel_traces
