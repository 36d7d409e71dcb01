WITH hours AS (SELECT ServiceName, date_trunc('hour', Timestamp) AS bucket_start, count(*) AS spans,
                      count(*) FILTER (WHERE StatusCode = 'STATUS_CODE_ERROR') AS failed
               FROM otel_traces WHERE Timestamp >= '2026-03-02' AND Timestamp < '2026-03-09' GROUP BY ALL)
SELECT ServiceName, bucket_start, spans, failed, failed / spans AS error_ratio,
       CAST(sum(failed) OVER (PARTITION BY ServiceName ORDER BY bucket_start) AS DOUBLE) * 100
       / sum(spans) OVER (PARTITION BY ServiceName) AS budget_used
FROM hours
