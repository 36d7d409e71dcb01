WITH s AS (
  SELECT ServiceName, MetricName, TimestampNs, "Count" AS c, "Sum" AS v,
         lag("Count") OVER w AS pc, lag("Sum") OVER w AS pv, lag(TimestampNs) OVER w AS pt
  FROM otel_metrics_summary
  WINDOW w AS (PARTITION BY MetricName, ServiceName, list_sort(map_entries(Attributes)),
                            list_sort(map_entries(ResourceAttributes))
               ORDER BY TimestampNs, "Count")),
d AS (
  SELECT *, CASE WHEN c < pc OR v < pv THEN c ELSE c - pc END AS dc,
            CASE WHEN c < pc OR v < pv THEN v ELSE v - pv END AS dv
  FROM s WHERE pt IS NOT NULL)
SELECT make_timestamp((TimestampNs // 3600000000000) * 3600000000) AS bucket_start, ServiceName, MetricName,
       CAST(sum(dc) AS BIGINT) AS "count", sum(dv) AS "sum",
       CASE WHEN sum(dc) <> 0 THEN sum(dv) / sum(dc) END AS mean
FROM d GROUP BY 1, 2, 3
