SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS bucket_start, MetricName, avg(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS avg_value,
       CAST(count(*) AS BIGINT) AS points
FROM otel_metrics_gauge WHERE MetricName IN ('system.cpu.utilization', 'system.memory.utilization', 'container.cpu.utilization', 'container.memory.percent', 'redis.memory.used')
GROUP BY 1, 2
