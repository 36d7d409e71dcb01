SELECT (SELECT CAST(count(*) AS BIGINT) FROM otel_logs WHERE lower(SeverityText) = 'error') AS error_logs,
       (SELECT CAST(count(*) AS BIGINT) FROM otel_traces WHERE StatusCode = 'STATUS_CODE_ERROR') AS failed_spans
