SELECT ServiceName,
       CAST(count(*) FILTER (WHERE NOT coalesce(starts_with(LogAttributes['status'], '2'), false)) AS BIGINT) AS matched,
       CAST(count(*) AS BIGINT) AS total
FROM otel_logs GROUP BY ServiceName
HAVING count(*) FILTER (WHERE NOT coalesce(starts_with(LogAttributes['status'], '2'), false)) > 0
