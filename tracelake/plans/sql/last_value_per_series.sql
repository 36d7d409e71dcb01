WITH k AS (
  SELECT *, list_sort(map_entries(Attributes)) AS ka, list_sort(map_entries(ResourceAttributes)) AS kr
  FROM otel_metrics_gauge),
r AS (
  SELECT *, row_number() OVER (PARTITION BY MetricName, ServiceName, ka, kr ORDER BY TimestampNs DESC, Value DESC) AS rn,
         count(*) OVER (PARTITION BY MetricName, ServiceName, ka, kr) AS n
  FROM k)
SELECT MetricName, ServiceName, map_from_entries(ka) AS Attributes, map_from_entries(kr) AS ResourceAttributes,
       make_timestamp(epoch_us(TimeUnix)) AS last_ts, Value AS last_value, CAST(n AS BIGINT) AS points
FROM r WHERE rn = 1
