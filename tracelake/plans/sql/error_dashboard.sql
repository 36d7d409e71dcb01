WITH t AS (SELECT (SELECT CAST(count(*) AS BIGINT) FROM otel_logs WHERE lower(SeverityText) = 'error') AS error_logs,
       (SELECT CAST(count(*) AS BIGINT) FROM otel_traces WHERE StatusCode = 'STATUS_CODE_ERROR') AS failed_spans), e AS (SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, 'logs' AS signal, CAST(count(*) AS BIGINT) AS errors
FROM otel_logs WHERE lower(SeverityText) = 'error' GROUP BY 1, 2
UNION ALL
SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, 'traces' AS signal, CAST(count(*) AS BIGINT) AS errors
FROM otel_traces WHERE StatusCode = 'STATUS_CODE_ERROR' GROUP BY 1, 2)
SELECT 'error_totals' AS tile, 'error_logs' AS series, CAST(NULL AS TIMESTAMP) AS bucket_start, CAST(NULL AS VARCHAR) AS group_value, CAST(error_logs AS DOUBLE) AS value FROM t
UNION ALL SELECT 'error_totals', 'failed_spans', NULL, NULL, CAST(failed_spans AS DOUBLE) FROM t
UNION ALL SELECT 'errors_over_time_by_service', 'errors:' || signal, bucket_start, ServiceName, CAST(errors AS DOUBLE) FROM e
