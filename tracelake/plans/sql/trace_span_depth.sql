WITH RECURSIVE n AS (
  SELECT DISTINCT TraceId, SpanId, ParentSpanId FROM otel_traces),
walk AS (
  SELECT TraceId, SpanId AS start, ParentSpanId AS parent, 0 AS depth, [SpanId] AS seen FROM n
  UNION ALL
  SELECT w.TraceId, w.start, p.ParentSpanId, w.depth + 1, list_append(w.seen, p.SpanId)
  FROM walk w JOIN n p ON p.TraceId = w.TraceId AND p.SpanId = w.parent
  WHERE w.parent <> '' AND NOT list_contains(w.seen, p.SpanId)),
last AS (
  SELECT TraceId, start, arg_max(parent, depth) AS parent, max(depth) AS depth, arg_max(seen, depth) AS seen
  FROM walk GROUP BY TraceId, start)
SELECT l.TraceId, l.start AS SpanId,
       CAST(CASE WHEN l.parent = '' OR p.SpanId IS NULL THEN l.depth END AS INTEGER) AS depth,
       l.parent = '' AS complete
FROM last l LEFT JOIN n p ON p.TraceId = l.TraceId AND p.SpanId = l.parent
