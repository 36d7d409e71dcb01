SELECT ServiceName, CAST(count(*) AS BIGINT) AS spans, CAST(sum(Duration) AS BIGINT) AS total_duration_ns
FROM otel_traces
WHERE "Timestamp" >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND "Timestamp" < TIMESTAMPTZ '2026-03-05 00:00:00+00'
GROUP BY ServiceName
