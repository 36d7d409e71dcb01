WITH slow AS (SELECT ServiceName, CAST(Duration AS DOUBLE) AS d, TimestampNs FROM otel_traces WHERE Duration > 100000000),
slow_groups AS (SELECT ServiceName, min(d) AS lowest, max(d) AS highest, arg_max(d, {'t': TimestampNs, 'v': d}) AS latest
  FROM slow GROUP BY 1),
memory AS (SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS h, TimestampNs,
       CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END AS v
  FROM otel_metrics_gauge WHERE MetricName = 'redis.memory.used')
SELECT 'slow_spans' AS tile, 'min' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, ServiceName AS group_value, lowest AS value FROM slow_groups
UNION ALL SELECT 'slow_spans', 'max', NULL, ServiceName, highest FROM slow_groups
UNION ALL SELECT 'slow_spans', 'last_value', NULL, ServiceName, latest FROM slow_groups
UNION ALL SELECT 'error_share', 'ratio', make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000), NULL,
       count(*) FILTER (StatusCode = 'STATUS_CODE_ERROR') / count(*)::DOUBLE FROM otel_traces GROUP BY 3
UNION ALL SELECT 'cache_memory', 'last_value', h, NULL, arg_max(v, {'t': TimestampNs, 'v': v}) FILTER (v IS NOT NULL)
  FROM memory GROUP BY h
UNION ALL SELECT 'orders', 'sum', NULL, Attributes['outcome'], sum(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END)
  FROM otel_metrics_sum WHERE MetricName = 'app.orders.placed' GROUP BY 4
UNION ALL SELECT 'severe_traces', 'count_distinct', make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000), NULL,
       count(DISTINCT TraceId)::DOUBLE FROM otel_logs WHERE SeverityNumber >= 17 AND TraceId <> '' GROUP BY 3
