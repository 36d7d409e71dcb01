WITH spans AS (
  SELECT DISTINCT TraceId, SpanId, ServiceName, TimestampNs, StatusCode = 'STATUS_CODE_ERROR' AS failed FROM otel_traces),
points AS (
  SELECT ServiceName, MetricName, TimestampNs, max(Value) AS reading FROM otel_metrics_gauge
  WHERE MetricName IN ('container.cpu.utilization', 'container.memory.percent') AND lower(Value::VARCHAR) <> 'nan'
  GROUP BY ALL),
wanted AS (SELECT s.*, m.MetricName FROM spans s, (SELECT DISTINCT MetricName FROM points) m)
SELECT w.ServiceName, w.MetricName, count(*) FILTER (WHERE failed) AS failed_spans,
       count(*) FILTER (WHERE NOT failed) AS other_spans, avg(reading) FILTER (WHERE failed) AS failed_mean,
       avg(reading) FILTER (WHERE NOT failed) AS other_mean
FROM wanted w ASOF JOIN points p
  ON p.ServiceName = w.ServiceName AND p.MetricName = w.MetricName AND w.TimestampNs >= p.TimestampNs
GROUP BY ALL
