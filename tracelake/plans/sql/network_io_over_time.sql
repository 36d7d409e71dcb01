SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS bucket_start, sum(Value) AS value_sum
FROM otel_metrics_sum WHERE MetricName = 'system.network.io'
GROUP BY 1
