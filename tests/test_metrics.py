"""Counter, histogram and summary increases and bucket quantiles against plain-Python versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracelake.operators import metrics as M
from tracelake.plans import metrics as PM
from tracelake.tables import METRICS_HISTOGRAM, METRICS_SUM

SERIES = ["MetricName", "ServiceName", "Attributes", "ResourceAttributes"]


def _key(r):
    return (r["MetricName"], r["ServiceName"], tuple(sorted((r["Attributes"] or {}).items())),
            tuple(sorted((r["ResourceAttributes"] or {}).items())))


def sum_rows(spark, values, times=None, attrs=None):
    times = times or list(range(len(values)))
    rows = [(None, "m", "", "1", "svc", float(v), attrs or {"a": "1"}, {"service.name": "svc"}, int(t * 1e9), 2)
            for v, t in zip(values, times)]
    return spark.createDataFrame(rows, METRICS_SUM)


def test_counter_delta_example(spark):
    out = M.counter_delta(sum_rows(spark, [10, 15, 3, 8])).orderBy("TimestampNs").collect()
    assert [r["delta"] for r in out] == [None, 5.0, 3.0, 5.0]
    assert out[1]["rate_per_s"] == pytest.approx(5.0)


def test_counter_delta_repeat_gives_zero_and_null_rate(spark):
    out = M.counter_delta(sum_rows(spark, [1, 4, 4], times=[0, 1, 1])).collect()
    assert sorted((r["TimestampNs"], -1 if r["delta"] is None else r["delta"]) for r in out) == \
        [(0, -1), (10**9, 0.0), (10**9, 3.0)]
    assert [r["rate_per_s"] for r in out if r["delta"] == 0.0] == [None]


def test_counter_delta_maps_equal_by_entries(spark):
    a = sum_rows(spark, [1, 2], attrs={"x": "1", "y": "2"})
    b = sum_rows(spark, [5], times=[2], attrs={"y": "2", "x": "1"})
    out = M.counter_delta(a.unionByName(b)).orderBy("TimestampNs").collect()
    assert [r["delta"] for r in out] == [None, 1.0, 3.0]


def test_counter_rates_match_brute_force(spark, small_dir):
    got = PM.counter_rates(spark, small_dir).collect()
    src = spark.read.parquet(f"{small_dir}/otel_metrics_sum.parquet").filter("AggregationTemporality = 2").collect()
    series = {}
    for r in src:
        series.setdefault(_key(r), []).append((r["TimestampNs"], r["Value"]))
    expected = []
    for k, pts in series.items():
        pts.sort()
        prev = None
        for ts, v in pts:
            if prev is None:
                d, rate = None, None
            else:
                d = v - prev[1] if v >= prev[1] else v
                dt = (ts - prev[0]) / 1e9
                rate = d / dt if dt != 0 else None
            expected.append((k, ts, v, d, rate))
            prev = (ts, v)
    got_rows = sorted((_key(r), r["TimestampNs"], r["Value"], r["delta"], r["rate_per_s"]) for r in got)
    expected.sort(key=lambda x: (x[0], x[1], x[2], -1 if x[3] is None else x[3]))
    got_rows.sort(key=lambda x: (x[0], x[1], x[2], -1 if x[3] is None else x[3]))
    assert len(got_rows) == len(expected)
    for g, e in zip(got_rows, expected):
        assert g[:3] == e[:3]
        assert (g[3] is None) == (e[3] is None) and (g[3] is None or math.isclose(g[3], e[3]))
        assert (g[4] is None) == (e[4] is None) and (g[4] is None or math.isclose(g[4], e[4]))


def hist_rows(spark, points):
    return spark.createDataFrame(
        [(None, "h", "", "ms", "svc", t, c, s, b, bounds, {"k": "v"}, {"service.name": "svc"}, int(ts))
         for ts, t, c, s, b, bounds in points], METRICS_HISTOGRAM)


def test_histogram_delta_resets_and_bound_changes(spark):
    pts = [(1, 2, 3, 3.0, [1, 1, 1], [10.0, 100.0]),
           (2, 2, 6, 7.0, [2, 3, 1], [10.0, 100.0]),
           (3, 2, 5, 9.0, [1, 3, 1], [10.0, 100.0]),     # a bucket dropped: reset
           (4, 2, 9, 12.0, [2, 3, 4], [10.0, 50.0]),     # bounds changed: reset
           (5, 1, 4, 1.0, [1, 1, 2], [10.0, 50.0])]      # delta point passes through
    out = M.histogram_delta(hist_rows(spark, pts)).orderBy("TimestampNs").collect()
    assert out[0]["delta_counts"] is None and out[0]["delta_count"] is None
    assert out[1]["delta_counts"] == [1, 2, 0] and out[1]["delta_count"] == 3 and out[1]["delta_sum"] == 4.0
    assert out[2]["delta_counts"] == [1, 3, 1] and out[2]["delta_count"] == 5
    assert out[3]["delta_counts"] == [2, 3, 4] and out[3]["delta_sum"] == 12.0
    assert out[4]["delta_counts"] == [1, 1, 2]


def test_bucket_quantile_example(spark):
    df = spark.createDataFrame([(1, [10.0, 100.0], [2, 6, 2], 20.0)], "g int, bounds array<double>, c array<bigint>, s double")
    nb = F.size("bounds")
    buckets = F.transform("c", lambda c, j: F.struct(F.when(j < nb, F.col("bounds")[j]).otherwise(F.lit(M.INF))
                                                     .alias("bound"), c.alias("cnt")))
    out = M.bucket_quantiles(df, buckets, [F.col("g")], {"p50": 0.5, "p99": 0.99},
                             count_col=F.lit(10).cast("long"), sum_col=F.col("s")).collect()[0]
    assert out["p50"] == pytest.approx(55.0)
    assert out["p99"] == pytest.approx(100.0)
    assert out["count"] == 10 and out["mean"] == pytest.approx(2.0)


def _quantile_from_buckets(buckets, q):
    n = sum(c for _, c in buckets)
    if n == 0:
        return None
    target = q * n
    run = 0
    finite = [b for b, _ in buckets if b != math.inf]
    for i, (b, c) in enumerate(buckets):
        if run + c >= target:
            if b == math.inf:
                return max(finite)
            lower = 0.0 if i == 0 else buckets[i - 1][0]
            return lower + (b - lower) * (target - run) / c
        run += c
    return None


def test_histogram_quantiles_match_brute_force(spark, small_dir):
    deltas = PM.histogram_deltas(spark, small_dir, "rpc.server.duration").filter("delta_counts IS NOT NULL").collect()
    groups = {}
    for r in deltas:
        key = (r["TimestampNs"] // 3_600_000_000_000, r["ServiceName"])
        g = groups.setdefault(key, {"b": {}, "sum": 0.0})
        bounds = list(r["ExplicitBounds"]) + [math.inf]
        for b, c in zip(bounds, r["delta_counts"]):
            g["b"][b] = g["b"].get(b, 0) + c
        g["sum"] += r["delta_sum"]
    got = {(int(r["bucket_start"].timestamp()) // 3600, r["ServiceName"]): r
           for r in PM.histogram_quantiles_over_time(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        buckets = sorted(g["b"].items())
        n = sum(c for _, c in buckets)
        assert got[key]["count"] == n
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            e = _quantile_from_buckets(buckets, q)
            assert (got[key][name] is None) == (e is None)
            if e is not None:
                assert got[key][name] == pytest.approx(e, rel=1e-9)


def test_exp_histogram_quantiles_match_brute_force(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/otel_metrics_exp_histogram.parquet").collect()
    groups = {}
    for r in src:
        key = (r["TimestampNs"] // 3_600_000_000_000, r["ServiceName"])
        g = groups.setdefault(key, {"b": {}, "count": 0, "sum": 0.0})
        g["b"][0.0] = g["b"].get(0.0, 0) + r["ZeroCount"]
        base_exp = 2.0 ** (-r["Scale"])
        for i, c in enumerate(r["PositiveBucketCounts"]):
            b = 2.0 ** ((r["PositiveOffset"] + i + 1) * base_exp)
            g["b"][b] = g["b"].get(b, 0) + c
        g["count"] += r["Count"]
        g["sum"] += r["Sum"]
    got = {(int(r["bucket_start"].timestamp()) // 3600, r["ServiceName"]): r
           for r in PM.exp_histogram_quantiles(spark, small_dir).collect()}
    assert set(got) == set(groups)
    for key, g in groups.items():
        buckets = sorted(g["b"].items())
        assert got[key]["count"] == g["count"]
        assert got[key]["mean"] == pytest.approx(g["sum"] / g["count"])
        for name, q in (("p50", 0.5), ("p95", 0.95)):
            assert got[key][name] == pytest.approx(_quantile_from_buckets(buckets, q), rel=1e-9)


def test_summary_means_match_brute_force(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/otel_metrics_summary.parquet").collect()
    series = {}
    for r in src:
        series.setdefault(_key(r), []).append((r["TimestampNs"], r["Count"], r["Sum"], r["ServiceName"],
                                               r["MetricName"]))
    agg = {}
    for pts in series.values():
        pts.sort(key=lambda p: (p[0], p[1]))
        for prev, cur in zip(pts, pts[1:]):
            reset = cur[1] < prev[1] or cur[2] < prev[2]
            dc, ds = (cur[1], cur[2]) if reset else (cur[1] - prev[1], cur[2] - prev[2])
            key = (cur[0] // 3_600_000_000_000, cur[3], cur[4])
            a = agg.setdefault(key, [0, 0.0])
            a[0] += dc
            a[1] += ds
    got = {(int(r["bucket_start"].timestamp()) // 3600, r["ServiceName"], r["MetricName"]): r
           for r in PM.summary_means_over_time(spark, small_dir).collect()}
    assert set(got) == set(agg)
    for k, (c, s) in agg.items():
        assert got[k]["count"] == c
        assert got[k]["sum"] == pytest.approx(s, abs=1e-9)


def test_last_value_prefers_latest_then_largest_and_nan(spark):
    rows = [(None, "g", "", "1", "s", v, {"a": "1"}, {"r": "1"}, ts) for ts, v in
            [(1, 5.0), (3, 1.0), (3, 2.0), (2, 9.0)]]
    rows += [(None, "g", "", "1", "s", v, {"a": "2"}, {"r": "1"}, ts) for ts, v in [(1, 1.0), (1, float("nan"))]]
    from tracelake.tables import METRICS_GAUGE
    df = spark.createDataFrame(rows, METRICS_GAUGE)
    out = df.groupBy("MetricName", M.map_key("Attributes").alias("k")).agg(
        F.max(F.struct("TimestampNs", "Value")).alias("m")).collect()
    vals = {tuple(x["k"][0]): x["m"]["Value"] for x in out}
    assert vals[("a", "1")] == 2.0
    assert math.isnan(vals[("a", "2")])
