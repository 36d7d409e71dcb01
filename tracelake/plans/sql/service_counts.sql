SELECT 'traces' AS signal, ServiceName, CAST(count(*) AS BIGINT) AS cnt FROM otel_traces GROUP BY ServiceName
UNION ALL
SELECT 'logs' AS signal, ServiceName, CAST(count(*) AS BIGINT) AS cnt FROM otel_logs GROUP BY ServiceName
