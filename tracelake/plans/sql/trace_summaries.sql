WITH s AS (SELECT DISTINCT ON (TraceId, SpanId) TraceId, SpanId, ParentSpanId, SpanName, ServiceName, TimestampNs, Duration, StatusCode
           FROM otel_traces)
SELECT TraceId, CAST(count(*) AS BIGINT) AS spans, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       min(CASE WHEN ParentSpanId = '' THEN SpanName END) AS root_name, min(TimestampNs) AS start_ns,
       max(TimestampNs + Duration) AS end_ns, max(TimestampNs + Duration) - min(TimestampNs) AS duration_ns,
       CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS failed_spans
FROM s GROUP BY TraceId
