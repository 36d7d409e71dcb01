SELECT make_timestamp(epoch_us(l."Timestamp")) AS log_ts, l.ServiceName AS log_service, l.SeverityText, l.Body, l.TraceId, l.SpanId,
       t.SpanName, t.ServiceName AS span_service, t.Duration, t.StatusCode
FROM otel_logs l JOIN otel_traces t ON l.TraceId = t.TraceId AND l.SpanId = t.SpanId
WHERE l.TraceId <> '' AND l.SpanId <> ''
