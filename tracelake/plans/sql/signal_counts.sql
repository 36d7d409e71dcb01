SELECT 'otel_traces' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min("Timestamp"))) AS first_ts, make_timestamp(epoch_us(max("Timestamp"))) AS last_ts FROM otel_traces
UNION ALL
SELECT 'otel_logs' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min("Timestamp"))) AS first_ts, make_timestamp(epoch_us(max("Timestamp"))) AS last_ts FROM otel_logs
UNION ALL
SELECT 'otel_metrics_gauge' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min(TimeUnix))) AS first_ts, make_timestamp(epoch_us(max(TimeUnix))) AS last_ts FROM otel_metrics_gauge
UNION ALL
SELECT 'otel_metrics_sum' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min(TimeUnix))) AS first_ts, make_timestamp(epoch_us(max(TimeUnix))) AS last_ts FROM otel_metrics_sum
UNION ALL
SELECT 'otel_metrics_histogram' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min(TimeUnix))) AS first_ts, make_timestamp(epoch_us(max(TimeUnix))) AS last_ts FROM otel_metrics_histogram
UNION ALL
SELECT 'otel_metrics_summary' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min(TimeUnix))) AS first_ts, make_timestamp(epoch_us(max(TimeUnix))) AS last_ts FROM otel_metrics_summary
UNION ALL
SELECT 'otel_metrics_exp_histogram' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ServiceName) AS BIGINT) AS services,
       make_timestamp(epoch_us(min(TimeUnix))) AS first_ts, make_timestamp(epoch_us(max(TimeUnix))) AS last_ts FROM otel_metrics_exp_histogram
