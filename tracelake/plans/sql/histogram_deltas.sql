WITH s AS (
  SELECT MetricName, ServiceName, Attributes, ResourceAttributes, TimestampNs, ExplicitBounds, BucketCounts,
         "Count" AS c, "Sum" AS v, AggregationTemporality AS t,
         lag(BucketCounts) OVER w AS pb, lag("Count") OVER w AS pc, lag("Sum") OVER w AS pv,
         lag(ExplicitBounds) OVER w AS pe, lag(TimestampNs) OVER w AS pt
  FROM otel_metrics_histogram
  WINDOW w AS (PARTITION BY MetricName, ServiceName, list_sort(map_entries(Attributes)),
                            list_sort(map_entries(ResourceAttributes))
               ORDER BY TimestampNs, "Count")),
d AS (
  SELECT *, pt IS NOT NULL AS has_prev,
         pt IS NOT NULL AND (pe IS DISTINCT FROM ExplicitBounds OR len(BucketCounts) <> len(pb) OR c < pc
           OR list_bool_or(list_transform(range(len(BucketCounts)), lambda i: BucketCounts[i + 1] < pb[i + 1])))
           AS reset
  FROM s)
SELECT MetricName, ServiceName, Attributes, ResourceAttributes, TimestampNs, ExplicitBounds,
       CASE WHEN t = 1 OR reset THEN BucketCounts
            WHEN has_prev THEN list_transform(range(len(BucketCounts)), lambda i: BucketCounts[i + 1] - pb[i + 1]) END
         AS delta_counts,
       CASE WHEN t = 1 OR reset THEN c WHEN has_prev THEN c - pc END AS delta_count,
       CASE WHEN t = 1 OR reset THEN v WHEN has_prev THEN v - pv END AS delta_sum
FROM d
