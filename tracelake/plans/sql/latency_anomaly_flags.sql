WITH s AS (SELECT DISTINCT ON (TraceId, SpanId) TraceId, SpanId, ServiceName, SpanName, Duration, "Timestamp",
                  ln(1 + Duration / 1e6) AS x FROM otel_traces),
m AS (SELECT ServiceName, SpanName, avg(x) AS mu, stddev_pop(x) AS sigma FROM s
      WHERE "Timestamp" >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND "Timestamp" < TIMESTAMPTZ '2026-03-06 00:00:00+00'
      GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT s.TraceId, s.SpanId, s.ServiceName, s.SpanName, s.Duration, (s.x - m.mu) / m.sigma AS z
FROM s JOIN m ON s.ServiceName = m.ServiceName AND s.SpanName = m.SpanName
WHERE s."Timestamp" >= TIMESTAMPTZ '2026-03-06 00:00:00+00' AND s."Timestamp" < TIMESTAMPTZ '2026-03-09 00:00:00+00'
  AND m.sigma > 0 AND (s.x - m.mu) / m.sigma > 3
