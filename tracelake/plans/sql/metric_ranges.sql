SELECT MetricName, CAST(count(*) AS BIGINT) AS samples,
       min(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS min_val,
       round(avg(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END), 4) AS avg_val,
       max(CASE WHEN lower(Value::VARCHAR) <> 'nan' THEN Value END) AS max_val
FROM otel_metrics_gauge GROUP BY MetricName
ORDER BY samples DESC, MetricName
