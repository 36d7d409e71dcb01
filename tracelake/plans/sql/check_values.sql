WITH c AS (SELECT ServiceName AS cand, count(*) AS n FROM otel_traces WHERE ServiceName IS NOT NULL GROUP BY 1),
w AS (SELECT * FROM (VALUES ('checkout'), ('payment-gateway-v3'), ('Frontend'), ('nginx-demo')) AS t(wanted)),
d AS (SELECT wanted, cand, n, levenshtein(cand, wanted) AS dist FROM w, c)
SELECT wanted, bool_or(cand = wanted) AS found, CAST(coalesce(sum(CASE WHEN cand = wanted THEN n END), 0) AS BIGINT) AS rows,
       arg_min(cand, (dist, cand)) AS closest, CAST(min(dist) AS INTEGER) AS distance
FROM d GROUP BY wanted
