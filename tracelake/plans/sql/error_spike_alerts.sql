SELECT make_timestamp((epoch_us("Timestamp") // 300000000) * 300000000) AS window_start, ServiceName,
       CAST(count(*) AS BIGINT) AS errors, min(Body) AS first_body
FROM otel_logs WHERE lower(SeverityText) = 'error'
GROUP BY 1, 2 HAVING count(*) >= 5
