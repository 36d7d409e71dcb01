WITH p AS (
  SELECT make_timestamp((TimestampNs // 3600000000000) * 3600000000) AS bucket_start, ServiceName, "Count" AS c,
         "Sum" AS v, ZeroCount, PositiveOffset, Scale, PositiveBucketCounts
  FROM otel_metrics_exp_histogram),
e AS (
  SELECT bucket_start, ServiceName, PositiveOffset, Scale, PositiveBucketCounts,
         unnest(generate_series(1, len(PositiveBucketCounts))) AS j
  FROM p),
b AS (
  SELECT bucket_start, ServiceName, 0.0 AS bound, ZeroCount AS cnt FROM p
  UNION ALL
  SELECT bucket_start, ServiceName, pow(2.0, CAST(PositiveOffset + j AS DOUBLE) * pow(2.0, -CAST(Scale AS DOUBLE))),
         PositiveBucketCounts[j]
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
  FROM c, (VALUES ('p50', 0.5), ('p95', 0.95)) l(name, q)
  GROUP BY bucket_start, ServiceName, l.name, l.q),
v AS (
  SELECT bucket_start, ServiceName, name,
         CASE WHEN n = 0 THEN NULL WHEN s.bound = 'inf'::DOUBLE THEN maxfin
              ELSE s.prev_bound + (s.bound - s.prev_bound) * (q * n - (s.cum - s.cnt)) / s.cnt END AS val
  FROM pick),
t AS (SELECT bucket_start, ServiceName, sum(c) AS n, sum(v) AS s FROM p GROUP BY 1, 2)
SELECT t.bucket_start, t.ServiceName, CAST(t.n AS BIGINT) AS "count", CASE WHEN t.n > 0 THEN t.s / t.n END AS mean,
       max(val) FILTER (WHERE name = 'p50') AS p50, max(val) FILTER (WHERE name = 'p95') AS p95
FROM t JOIN v ON t.bucket_start = v.bucket_start AND t.ServiceName = v.ServiceName
GROUP BY t.bucket_start, t.ServiceName, t.n, t.s
