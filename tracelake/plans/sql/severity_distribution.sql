SELECT SeverityText, CAST(count(*) AS BIGINT) AS cnt FROM otel_logs GROUP BY SeverityText
