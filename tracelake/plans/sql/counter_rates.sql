WITH s AS (
  SELECT MetricName, ServiceName, Attributes, ResourceAttributes, TimestampNs, Value,
         lag(Value) OVER w AS pv, lag(TimestampNs) OVER w AS pts
  FROM otel_metrics_sum
  WHERE AggregationTemporality = 2
  WINDOW w AS (PARTITION BY MetricName, ServiceName, list_sort(map_entries(Attributes)),
                            list_sort(map_entries(ResourceAttributes))
               ORDER BY TimestampNs, Value)),
d AS (
  SELECT *, CASE WHEN pts IS NULL THEN NULL WHEN Value >= pv THEN Value - pv ELSE Value END AS delta FROM s)
SELECT MetricName, ServiceName, Attributes, ResourceAttributes, TimestampNs, Value, delta,
       CASE WHEN delta IS NULL OR TimestampNs = pts THEN NULL
            ELSE delta / (CAST(TimestampNs - pts AS DOUBLE) / 1e9) END AS rate_per_s
FROM d
