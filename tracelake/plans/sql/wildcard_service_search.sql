SELECT ServiceName, SpanName, CAST(count(*) AS BIGINT) AS spans
FROM otel_traces
WHERE (ServiceName LIKE 'frontend-%' ESCAPE '\' OR ServiceName = 'cart') AND StatusCode = 'STATUS_CODE_ERROR'
GROUP BY 1, 2
