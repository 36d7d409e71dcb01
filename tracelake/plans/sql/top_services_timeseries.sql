WITH top AS (SELECT ServiceName FROM otel_traces GROUP BY 1 ORDER BY count(*) DESC, ServiceName LIMIT 5)
SELECT make_timestamp((epoch_us("Timestamp") // 3600000000) * 3600000000) AS bucket_start, ServiceName, CAST(count(*) AS BIGINT) AS span_count
FROM otel_traces WHERE ServiceName IN (SELECT ServiceName FROM top)
GROUP BY 1, 2
