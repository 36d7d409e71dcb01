SELECT make_timestamp((epoch_us(TimeUnix) // 3600000000) * 3600000000) AS bucket_start, MetricName, ServiceName, Attributes['outcome'] AS outcome,
       sum(Value) AS total, CAST(count(*) AS BIGINT) AS points
FROM otel_metrics_sum WHERE AggregationTemporality = 1
GROUP BY 1, 2, 3, 4
