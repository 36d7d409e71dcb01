SELECT ServiceName, avg(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS avg_value, CAST(count(*) AS BIGINT) AS points
FROM otel_metrics_gauge WHERE MetricName = 'container.cpu.utilization'
GROUP BY ServiceName
ORDER BY avg_value DESC NULLS LAST, ServiceName
