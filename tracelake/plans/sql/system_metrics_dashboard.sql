WITH k AS (
  SELECT avg(CASE WHEN MetricName = 'system.cpu.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS cpu_utilization, avg(CASE WHEN MetricName = 'system.memory.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS memory_utilization,
         avg(CASE WHEN MetricName = 'container.cpu.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS container_cpu, avg(CASE WHEN MetricName = 'container.memory.percent' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS container_memory_percent
  FROM otel_metrics_gauge),
n AS (SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS b, sum(Value) AS value_sum FROM otel_metrics_sum WHERE MetricName = 'system.network.io' GROUP BY 1),
g AS (SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS b, MetricName, avg(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS avg_value FROM otel_metrics_gauge
      WHERE MetricName IN ('system.cpu.utilization', 'system.memory.utilization', 'container.cpu.utilization') GROUP BY 1, 2)
SELECT 'system_metrics_kpis' AS tile, 'cpu_utilization' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, CAST(NULL AS VARCHAR) AS group_value, cpu_utilization AS value FROM k
UNION ALL SELECT 'system_metrics_kpis', 'memory_utilization', NULL, NULL, memory_utilization FROM k
UNION ALL SELECT 'system_metrics_kpis', 'container_cpu', NULL, NULL, container_cpu FROM k
UNION ALL SELECT 'system_metrics_kpis', 'container_memory_percent', NULL, NULL, container_memory_percent FROM k
UNION ALL SELECT 'network_io_over_time', 'value_sum', b, NULL, value_sum FROM n
UNION ALL SELECT 'gauge_means_over_time', 'avg_value', b, MetricName, avg_value FROM g
