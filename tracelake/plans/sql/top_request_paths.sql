WITH p AS (
  SELECT split_part(split_part(LogAttributes['request'], ' ', 2), '?', 1) AS path, (starts_with(LogAttributes['status'], '4') OR starts_with(LogAttributes['status'], '5')) AS err FROM otel_logs WHERE ServiceName = 'nginx-demo' AND len(string_split(LogAttributes['request'], ' ')) >= 2),
g AS (SELECT path, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE err) AS BIGINT) AS errors
      FROM p GROUP BY path)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path ASC) AS INTEGER) AS rank, path, requests, errors
FROM g ORDER BY requests DESC, path ASC LIMIT 10
