SELECT LogAttributes['status'] AS status, CAST(count(*) AS BIGINT) AS requests
FROM otel_logs WHERE ServiceName = 'nginx-demo'
GROUP BY 1
ORDER BY requests DESC, status ASC NULLS LAST
