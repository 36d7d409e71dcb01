"""Sketch error bounds against exact answers, and filter / format semantics."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from tracelake.functions import filters as FL
from tracelake.functions.formatting import format_value
from tracelake.functions.scalars import numeric_text, request_path
from tracelake.operators.sketches import heavy_hitters
from tracelake.plans import access, discovery, services


def test_unique_clients_within_bound(spark, small_dir):
    got = {r["day"]: r for r in access.approx_unique_clients(spark, small_dir).collect()}
    logs = spark.read.parquet(f"{small_dir}/otel_logs.parquet").filter("ServiceName = 'nginx-demo'")
    exact = {r["d"]: r for r in logs.groupBy(F.to_date("Timestamp").alias("d")).agg(
        F.count_distinct(F.col("LogAttributes")["remote_addr"]).alias("n"), F.count("*").alias("rows")).collect()}
    assert set(got) == set(exact)
    for d, e in exact.items():
        assert got[d]["requests"] == e["rows"]
        if e["n"] < 100:
            assert got[d]["approx_clients"] == e["n"]
        else:
            assert abs(got[d]["approx_clients"] - e["n"]) <= 0.05 * e["n"]


def test_heavy_hitters_bounds_under_skew(spark):
    # one item holds a third of all rows, a few are just around the thresholds, the rest is a long tail
    rows = [("hot",)] * 3000 + [("one_pct",)] * 95 + [("near",)] * 60 + [("low",)] * 40
    rows += [(f"tail{i % 3000}",) for i in range(5805)]
    df = spark.createDataFrame(rows, "path string").repartition(7)
    n = len(rows)
    got = {r["path"]: r for r in heavy_hitters(df, "path", 0.01, 0.005).collect()}
    exact = {}
    for (p,) in rows:
        exact[p] = exact.get(p, 0) + 1
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r["approx_count"] - exact[p]) <= 0.005 * n
        assert r["share"] == pytest.approx(r["approx_count"] / n)


def test_approx_top_paths_contract(spark, small_dir):
    got = {r["path"]: r["approx_requests"] for r in access.approx_top_paths(spark, small_dir).collect()}
    exact = {r["path"]: r["n"] for r in spark.read.parquet(f"{small_dir}/otel_logs.parquet")
             .filter("ServiceName = 'nginx-demo'")
             .select(request_path(F.col("LogAttributes")["request"]).alias("path")).filter("path IS NOT NULL")
             .groupBy("path").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
    for p, c in got.items():
        assert exact[p] >= 0.005 * n and abs(c - exact[p]) <= 0.005 * n


def test_approx_latency_rank_error(spark, small_dir):
    got = services.approx_latency_percentiles(spark, small_dir).collect()
    durs = {}
    for r in spark.read.parquet(f"{small_dir}/otel_traces.parquet").select("ServiceName", "Duration").collect():
        durs.setdefault(r["ServiceName"], []).append(r["Duration"])
    for r in got:
        vals = sorted(durs[r["ServiceName"]])
        n = len(vals)
        assert r["n"] == n
        for name, q in (("p50_ns", 0.5), ("p95_ns", 0.95), ("p99_ns", 0.99)):
            v = r[name]
            assert v in set(vals)
            assert bisect.bisect_left(vals, v) <= (q + 0.01) * n
            assert bisect.bisect_right(vals, v) >= (q - 0.01) * n


def test_check_values_example(spark, small_dir):
    out = {r["wanted"]: r for r in discovery.check_values(spark, small_dir).collect()}
    assert out["payment-gateway-v3"]["found"] is False and out["payment-gateway-v3"]["closest"] == "payment"
    assert out["checkout"]["found"] and out["checkout"]["distance"] == 0 and out["checkout"]["rows"] > 0


def test_filters(spark):
    df = spark.createDataFrame([("frontend-proxy", "200"), ("frontend", None), ("cart", "500"), ("a_b", "404"),
                                ("axb", "4")], "s string, status string")
    def pick(pred):
        return sorted(r["s"] for r in df.filter(pred).collect())
    assert pick(FL.wildcard("s", "frontend-*")) == ["frontend-proxy"]
    assert pick(FL.wildcard("s", "a_*")) == ["a_b"]
    assert pick(FL.wildcard("s", "*ar*")) == ["cart"]
    assert pick(FL.negate(F.col("status").startswith("2"))) == ["a_b", "axb", "cart", "frontend"]
    assert pick(FL.any_of(FL.eq("s", "cart"), FL.compare("status", ">", 450, text=True))) == ["cart"]
    assert pick(FL.all_of()) == sorted(r["s"] for r in df.collect())


def test_numeric_text(spark):
    df = spark.createDataFrame([("0.1",), ("-",), ("",), ("0.1, 0.2",), (" 1",), ("3.",), (None,)], "v string")
    assert [r[0] for r in df.select(numeric_text("v")).collect()] == [0.1, None, None, None, None, 3.0, None]


def test_format_value(spark):
    df = spark.createDataFrame([(1234.5, 0.1234, 2048.0, 0.25, 1999.999)], "n double, p double, b double, t double, c double")
    r = df.select(format_value("n", "number", 1, True).alias("n"), format_value("p", "percent", 1).alias("p"),
                  format_value("b", "byte", 1).alias("b"), format_value("t", "time", 0).alias("t"),
                  format_value("c", "currency", 2, True, currency_symbol="€").alias("c"),
                  format_value("n", "number", 1, average=True).alias("a")).first()
    assert (r["n"], r["p"], r["b"], r["t"], r["c"], r["a"]) == ("1,234.5", "12.3%", "2.0KB", "250ms", "€2,000.00", "1.2k")
