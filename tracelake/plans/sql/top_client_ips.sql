WITH g AS (
  SELECT LogAttributes['remote_addr'] AS remote_addr, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5'))) AS BIGINT) AS error_requests
  FROM otel_logs WHERE ServiceName = 'nginx-demo' AND LogAttributes['remote_addr'] IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, remote_addr ASC) AS INTEGER) AS rank, remote_addr, requests,
       error_requests
FROM g ORDER BY requests DESC, remote_addr ASC LIMIT 10
