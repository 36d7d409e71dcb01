SELECT LogAttributes['status'] AS value, CAST(count(*) AS BIGINT) AS cnt
FROM otel_logs WHERE ServiceName = 'nginx-demo'
GROUP BY 1
