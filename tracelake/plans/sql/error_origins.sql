WITH RECURSIVE failed AS (
  SELECT DISTINCT TraceId, SpanId, ParentSpanId, ServiceName, SpanName FROM otel_traces WHERE StatusCode = 'STATUS_CODE_ERROR'),
walk AS (
  SELECT TraceId, SpanId AS origin, SpanId AS at, ParentSpanId AS parent, 0 AS hops, [SpanId] AS seen FROM failed f
  WHERE NOT EXISTS (FROM failed c WHERE c.TraceId = f.TraceId AND c.ParentSpanId = f.SpanId AND f.SpanId <> '')
  UNION ALL
  SELECT w.TraceId, w.origin, p.SpanId, p.ParentSpanId, w.hops + 1, list_append(w.seen, p.SpanId)
  FROM walk w JOIN failed p ON p.TraceId = w.TraceId AND p.SpanId = w.parent
  WHERE w.parent <> '' AND NOT list_contains(w.seen, p.SpanId)),
tops AS (
  SELECT * FROM walk w
  WHERE w.parent = '' OR NOT EXISTS (FROM failed p WHERE p.TraceId = w.TraceId AND p.SpanId = w.parent))
SELECT o.ServiceName AS origin_service, o.SpanName AS origin_name, s.ServiceName AS surfaced_service,
       s.SpanName AS surfaced_name, count(*) AS errors, count(DISTINCT t.TraceId) AS traces, max(t.hops) AS max_hops
FROM tops t JOIN failed o ON o.TraceId = t.TraceId AND o.SpanId = t.origin
JOIN failed s ON s.TraceId = t.TraceId AND s.SpanId = t.at
GROUP BY ALL
