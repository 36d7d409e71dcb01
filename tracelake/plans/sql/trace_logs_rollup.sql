WITH t AS (SELECT TraceId, CAST(count(*) AS BIGINT) AS spans, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
                  CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS failed_spans
           FROM otel_traces WHERE TraceId <> '' GROUP BY 1),
l AS (SELECT TraceId, count(*) AS logs, count(*) FILTER (WHERE lower(SeverityText) = 'error') AS error_logs FROM otel_logs WHERE TraceId <> '' GROUP BY 1)
SELECT t.TraceId, spans, services, failed_spans, CAST(coalesce(logs, 0) AS BIGINT) AS logs,
       CAST(coalesce(error_logs, 0) AS BIGINT) AS error_logs
FROM t LEFT JOIN l ON t.TraceId = l.TraceId
