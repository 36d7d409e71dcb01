WITH spans AS (
  SELECT DISTINCT ON (TraceId, SpanId) ServiceName, StatusCode = 'STATUS_CODE_ERROR' AS failed, SpanAttributes, ResourceAttributes
  FROM otel_traces),
entries AS (
  SELECT ServiceName, failed, 'SpanAttributes' AS source, unnest(map_entries(SpanAttributes)) AS e FROM spans
  UNION ALL
  SELECT ServiceName, failed, 'ResourceAttributes', unnest(map_entries(ResourceAttributes)) FROM spans),
counted AS (
  SELECT ServiceName, source, e.key AS key, e.value AS value, count(*) AS spans, count(*) FILTER (WHERE failed) AS failed_spans
  FROM entries WHERE e.value IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
totals AS (
  SELECT ServiceName, count(*) FILTER (WHERE failed) AS all_failed, count(*) FILTER (WHERE NOT failed) AS all_others
  FROM spans GROUP BY ALL)
SELECT ServiceName, source, key, value, spans, failed_spans, failed_spans / all_failed AS failed_share,
       (spans - failed_spans) / all_others AS other_share
FROM counted JOIN totals USING (ServiceName)
WHERE all_failed > 0 AND all_others > 0
  AND failed_spans::HUGEINT * all_others > (spans - failed_spans)::HUGEINT * all_failed
