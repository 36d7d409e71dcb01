WITH k AS (
  SELECT 'otel_traces.SpanAttributes' AS source, key, CAST(count(*) AS BIGINT) AS rows
  FROM (SELECT unnest(map_keys(SpanAttributes)) AS key FROM otel_traces) GROUP BY key
  UNION ALL SELECT 'otel_traces.ResourceAttributes' AS source, key, CAST(count(*) AS BIGINT) AS rows
  FROM (SELECT unnest(map_keys(ResourceAttributes)) AS key FROM otel_traces) GROUP BY key
  UNION ALL SELECT 'otel_logs.LogAttributes' AS source, key, CAST(count(*) AS BIGINT) AS rows
  FROM (SELECT unnest(map_keys(LogAttributes)) AS key FROM otel_logs) GROUP BY key
  UNION ALL SELECT 'otel_logs.ResourceAttributes' AS source, key, CAST(count(*) AS BIGINT) AS rows
  FROM (SELECT unnest(map_keys(ResourceAttributes)) AS key FROM otel_logs) GROUP BY key)
SELECT source, key, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY key) AS r FROM k) WHERE r <= 100
