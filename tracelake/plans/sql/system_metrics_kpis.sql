SELECT avg(CASE WHEN MetricName = 'system.cpu.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS cpu_utilization,
       avg(CASE WHEN MetricName = 'system.memory.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS memory_utilization,
       avg(CASE WHEN MetricName = 'container.cpu.utilization' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS container_cpu,
       avg(CASE WHEN MetricName = 'container.memory.percent' AND lower(Value::VARCHAR) <> 'nan' THEN Value END) AS container_memory_percent
FROM otel_metrics_gauge
