WITH s AS (SELECT DISTINCT ON (TraceId, SpanId) TraceId, SpanId, ParentSpanId, ServiceName, Duration, StatusCode FROM otel_traces)
SELECT p.ServiceName AS caller, c.ServiceName AS callee, CAST(count(*) AS BIGINT) AS calls, avg(c.Duration) AS avg_duration_ns,
       CAST(count(*) FILTER (WHERE c.StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS failed_calls
FROM s c JOIN s p ON c.TraceId = p.TraceId AND c.ParentSpanId = p.SpanId
WHERE c.ParentSpanId <> '' AND p.ServiceName <> c.ServiceName
GROUP BY 1, 2
