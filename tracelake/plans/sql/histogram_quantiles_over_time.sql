WITH h AS (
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
),
p AS (
  SELECT TimestampNs, ServiceName, delta_sum, delta_counts, ExplicitBounds
  FROM h WHERE MetricName = 'rpc.server.duration' AND delta_counts IS NOT NULL),
e AS (
  SELECT make_timestamp((TimestampNs // 3600000000000) * 3600000000) AS bucket_start, ServiceName, ExplicitBounds,
         delta_counts, unnest(generate_series(1, len(delta_counts))) AS j
  FROM p),
b AS (
  SELECT bucket_start, ServiceName,
         CASE WHEN j <= len(ExplicitBounds) THEN ExplicitBounds[j] ELSE 'inf'::DOUBLE END AS bound, delta_counts[j] AS cnt
  FROM e),
m AS (SELECT bucket_start, ServiceName, bound, sum(cnt) AS cnt FROM b GROUP BY 1, 2, 3),
c AS (
  SELECT *, sum(cnt) OVER (PARTITION BY bucket_start, ServiceName ORDER BY bound ROWS UNBOUNDED PRECEDING) AS cum,
         sum(cnt) OVER (PARTITION BY bucket_start, ServiceName) AS n,
         coalesce(lag(bound) OVER (PARTITION BY bucket_start, ServiceName ORDER BY bound), 0.0) AS prev_bound,
         max(CASE WHEN bound < 'inf'::DOUBLE THEN bound END) OVER (PARTITION BY bucket_start, ServiceName) AS maxfin
  FROM m),
pick AS (
  SELECT bucket_start, ServiceName, l.name, l.q, any_value(n) AS n, any_value(maxfin) AS maxfin,
         arg_min(struct_pack(bound := bound, cnt := cnt, cum := cum, prev_bound := prev_bound), bound)
           FILTER (WHERE cum >= l.q * n) AS s
  FROM c, (VALUES ('p50', 0.5), ('p95', 0.95), ('p99', 0.99)) l(name, q)
  GROUP BY bucket_start, ServiceName, l.name, l.q),
v AS (
  SELECT bucket_start, ServiceName, name,
         CASE WHEN n = 0 THEN NULL WHEN s.bound = 'inf'::DOUBLE THEN maxfin
              ELSE s.prev_bound + (s.bound - s.prev_bound) * (q * n - (s.cum - s.cnt)) / s.cnt END AS val
  FROM pick),
t AS (
  SELECT make_timestamp((TimestampNs // 3600000000000) * 3600000000) AS bucket_start, ServiceName,
         sum(list_sum(delta_counts)) AS n, sum(delta_sum) AS s
  FROM p GROUP BY 1, 2)
SELECT t.bucket_start, t.ServiceName, CAST(t.n AS BIGINT) AS "count", CASE WHEN t.n > 0 THEN t.s / t.n END AS mean,
       max(val) FILTER (WHERE name = 'p50') AS p50, max(val) FILTER (WHERE name = 'p95') AS p95,
       max(val) FILTER (WHERE name = 'p99') AS p99
FROM t JOIN v ON t.bucket_start = v.bucket_start AND t.ServiceName = v.ServiceName
GROUP BY t.bucket_start, t.ServiceName, t.n, t.s
