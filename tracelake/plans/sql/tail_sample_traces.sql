WITH s AS (
  SELECT TraceId, count(DISTINCT SpanId) AS spans, bool_or(StatusCode = 'STATUS_CODE_ERROR') AS failed,
         bool_or(Duration > 1000000000) AS slow
  FROM otel_traces WHERE TraceId <> '' GROUP BY ALL),
l AS (SELECT TraceId, count(*) AS logs FROM otel_logs WHERE TraceId <> '' GROUP BY ALL),
judged AS (
  SELECT TraceId, CASE WHEN failed THEN 'failed' WHEN slow THEN 'slow'
                       WHEN lower(right(TraceId, 14)) >= 'e6666666666667' THEN 'sampled' END AS reason,
         coalesce(spans, 0) AS spans, coalesce(logs, 0) AS logs
  FROM s FULL JOIN l USING (TraceId))
SELECT TraceId, reason, CASE reason WHEN 'sampled' THEN 10 ELSE 1 END AS weight, spans, logs
FROM judged WHERE reason IS NOT NULL
