SELECT ServiceName, CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS BIGINT) AS error_spans,
       CAST(count(*) AS BIGINT) AS total_spans,
       CAST(count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS DOUBLE) / count(*) AS error_ratio
FROM otel_traces GROUP BY ServiceName
