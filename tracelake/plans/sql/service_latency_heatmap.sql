WITH bounds AS (SELECT unnest([1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500]) AS ms),
spans AS (SELECT date_trunc('hour', Timestamp) AS bucket_start, ServiceName,
                 CAST((SELECT count(*) FROM bounds WHERE ms::BIGINT * 1000000 < Duration) AS INTEGER) AS latency_bucket FROM otel_traces)
SELECT bucket_start, ServiceName, latency_bucket,
       CAST([1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500][latency_bucket + 1] AS DOUBLE) AS upper_ms, count(*) AS spans
FROM spans GROUP BY ALL
