WITH k AS (
  SELECT CAST(count(*) AS DOUBLE) AS total_requests,
         CAST(count(*) FILTER (WHERE (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5'))) AS DOUBLE) AS error_requests,
         avg(CASE WHEN regexp_full_match(LogAttributes['upstream_response_time'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(LogAttributes['upstream_response_time'] AS DOUBLE) END) AS avg_upstream_s,
         CAST(count(DISTINCT LogAttributes['remote_addr']) AS DOUBLE) AS unique_client_ips
  FROM otel_logs WHERE ServiceName = 'nginx-demo'),
t AS (
  SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS b, CAST(count(*) AS DOUBLE) AS requests,
         CAST(count(*) FILTER (WHERE (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5'))) AS DOUBLE) AS errors, avg(CASE WHEN regexp_full_match(LogAttributes['upstream_response_time'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(LogAttributes['upstream_response_time'] AS DOUBLE) END) AS avg_upstream_s
  FROM otel_logs WHERE ServiceName = 'nginx-demo' GROUP BY 1),
s AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS b, LogAttributes['status'] AS status, CAST(count(*) AS DOUBLE) AS requests FROM otel_logs WHERE ServiceName = 'nginx-demo' GROUP BY 1, 2),
br AS (SELECT LogAttributes['status'] AS status, CAST(count(*) AS DOUBLE) AS requests FROM otel_logs WHERE ServiceName = 'nginx-demo' GROUP BY 1)
SELECT 'access_kpis' AS tile, 'total_requests' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, CAST(NULL AS VARCHAR) AS group_value, total_requests AS value FROM k
UNION ALL SELECT 'access_kpis', 'error_requests', NULL, NULL, error_requests FROM k
UNION ALL SELECT 'access_kpis', 'avg_upstream_s', NULL, NULL, avg_upstream_s FROM k
UNION ALL SELECT 'access_kpis', 'unique_client_ips', NULL, NULL, unique_client_ips FROM k
UNION ALL SELECT 'access_requests_over_time', 'requests', b, NULL, requests FROM t
UNION ALL SELECT 'access_requests_over_time', 'errors', b, NULL, errors FROM t
UNION ALL SELECT 'access_requests_over_time', 'avg_upstream_s', b, NULL, avg_upstream_s FROM t
UNION ALL SELECT 'access_status_over_time', 'requests', b, status, requests FROM s
UNION ALL SELECT 'access_status_breakdown', 'requests', NULL, status, requests FROM br
