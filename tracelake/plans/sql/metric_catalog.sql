SELECT 'gauge' AS type, MetricName, CAST(count(*) AS BIGINT) AS points, min(MetricUnit) AS unit FROM otel_metrics_gauge GROUP BY MetricName
UNION ALL
SELECT 'sum' AS type, MetricName, CAST(count(*) AS BIGINT) AS points, min(MetricUnit) AS unit FROM otel_metrics_sum GROUP BY MetricName
UNION ALL
SELECT 'histogram' AS type, MetricName, CAST(count(*) AS BIGINT) AS points, min(MetricUnit) AS unit FROM otel_metrics_histogram GROUP BY MetricName
UNION ALL
SELECT 'summary' AS type, MetricName, CAST(count(*) AS BIGINT) AS points, min(MetricUnit) AS unit FROM otel_metrics_summary GROUP BY MetricName
UNION ALL
SELECT 'exponential_histogram' AS type, MetricName, CAST(count(*) AS BIGINT) AS points, min(MetricUnit) AS unit FROM otel_metrics_exp_histogram GROUP BY MetricName
