"""Span depth, global ranks, batches, clamping and rebasing against plain-Python versions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracelake.operators import timeline as TL
from tracelake.operators.quantiles import exact_quantiles
from tracelake.operators.ranking import global_rank
from tracelake.operators.traces import span_depths, trace_summaries
from tracelake.plans import timeline as PT


def spans(spark, rows):
    """rows: (trace, span, parent); other span columns get fixed values."""
    return spark.createDataFrame([(t, s, p, "op", "svc", 1, 5, "STATUS_CODE_OK") for t, s, p in rows],
                                 "TraceId string, SpanId string, ParentSpanId string, SpanName string, "
                                 "ServiceName string, TimestampNs long, Duration long, StatusCode string")


def python_depth(nodes):
    parent = {(t, s): p for t, s, p in nodes}
    out = {}
    for (t, s), p in parent.items():
        seen, depth, cur = {s}, 0, (t, s)
        while True:
            p = parent[cur]
            if p == "":
                out[(t, s)] = (depth, True)
                break
            if (t, p) not in parent:
                out[(t, s)] = (depth, False)
                break
            if p in seen:
                out[(t, s)] = (None, False)
                break
            seen.add(p)
            depth += 1
            cur = (t, p)
    return out


def test_span_depth_cases(spark):
    rows = [("t1", "r", ""), ("t1", "a", "r"), ("t1", "b", "a"), ("t1", "c", "b"), ("t1", "d", "c"), ("t1", "e", "d"),
            ("t1", "a", "r"),                                     # a re-sent copy
            ("t2", "x", "missing"), ("t2", "y", "x"),             # parent never arrived
            ("t3", "p", "q"), ("t3", "q", "p"), ("t3", "z", "p"),  # a cycle and a span hanging off it
            ("t4", "s", "s"),                                     # parent is itself
            ("t5", "r", "")] + [("t5", f"c{i}", "r") for i in range(50)]  # many children of one root
    got = {(r["TraceId"], r["SpanId"]): (r["depth"], r["complete"]) for r in span_depths(spans(spark, rows)).collect()}
    assert got == python_depth(list(dict.fromkeys(rows)))
    assert got[("t1", "e")] == (5, True) and got[("t2", "y")] == (1, False) and got[("t3", "z")] == (None, False)


def test_span_depth_matches_brute_force_on_data(spark, odd_dir):
    df = spark.read.parquet(f"{odd_dir}/otel_traces.parquet")
    nodes = {(r["TraceId"], r["SpanId"]): r["ParentSpanId"] for r in df.select("TraceId", "SpanId", "ParentSpanId").collect()}
    expected = python_depth([(t, s, p) for (t, s), p in nodes.items()])
    got = {(r["TraceId"], r["SpanId"]): (r["depth"], r["complete"]) for r in span_depths(df).collect()}
    assert got == expected


def test_trace_summary_root_and_duration(spark):
    df = spans(spark, [("t", "r", ""), ("t", "a", "r"), ("t", "a", "r")])
    row = trace_summaries(df).collect()[0]
    assert row["spans"] == 2 and row["root_name"] == "op" and row["duration_ns"] == 5


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_rank_is_dense_and_ordered(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v"), (F.col("id") % 3).alias("k"))
    df = df.unionByName(df.limit(100))                  # repeated rows
    ranked = global_rank(df, ["v", "k"], num_partitions=parts).orderBy("seq").collect()
    assert [r["seq"] for r in ranked] == list(range(1100))
    keys = [(r["v"], r["k"]) for r in ranked]
    assert keys == sorted(keys)


def test_batches_of_fifty(spark):
    df = spark.range(0, 120).select(F.lit("f").alias("file"), F.col("id").alias("line_no"),
                                    (F.lit(1000) - F.col("id")).alias("ts_ns"))
    out = TL.assign_batches(df, ["ts_ns", "file", "line_no"], 50).collect()
    sizes = {}
    for r in out:
        sizes[r["batch_no"]] = sizes.get(r["batch_no"], 0) + 1
        assert r["batch_ts_ns"] == 1000 - 119 + r["batch_no"] * 50
    assert sizes == {0: 50, 1: 50, 2: 20}


def test_access_batches_match_python_sort(spark, small_dir):
    import datetime as dt
    import json
    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet").collect()
    recs = []
    for r in lines:
        if not r["line"].strip():
            continue
        try:
            obj = json.loads(r["line"])
            t = dt.datetime.strptime(obj["time_local"], "%d/%b/%Y:%H:%M:%S %z")
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        recs.append((int(t.timestamp()) * 10**9, r["file"], r["line_no"]))
    recs.sort()
    got = PT.access_batches(spark, small_dir).orderBy("seq").collect()
    assert [(r["ts_ns"], r["file"], r["line_no"]) for r in got] == recs
    assert all(r["batch_no"] == r["seq"] // 50 for r in got)


@pytest.mark.parametrize("n,lo,hi", [(20, 1, 19), (100, 5, 95), (1, 0, 0)])
def test_clamp_bounds(spark, n, lo, hi):
    df = spark.range(0, n).select(F.lit("traces").alias("signal"), F.col("id").alias("ts_ns"), F.lit("").alias("payload"))
    out = {r["ts_ns"]: r["sort_ts_ns"] for r in TL.clamp_timestamps(df).collect()}
    assert out == {t: max(lo, min(hi, t)) for t in range(n)}


def test_rebase_example(spark):
    sec = 10**9
    df = spark.range(0, 100).select(
        F.lit("logs").alias("signal"), (F.col("id") * sec).alias("ts_ns"),
        F.concat(F.lit('{"timeUnixNano" : "'), (F.col("id") * sec).cast("string"), F.lit('","x":1}')).alias("payload"))
    clamped = TL.clamp_timestamps(df)
    summary = TL.timeline_summary(clamped, 45).first()
    assert summary["ratio"] == pytest.approx(0.5)
    anchor = 10**18
    out = {r["ts_ns"] // sec: r for r in TL.rebase_timeline(clamped, summary["start_ns"], summary["ratio"], anchor).collect()}
    assert out[25]["new_ts_ns"] == anchor + 10 * sec
    assert out[0]["payload"] == '{"timeUnixNano":"%d","x":1}' % (anchor - 5 * sec)
    assert out[99]["payload"] == '{"timeUnixNano":"%d","x":1}' % (anchor + 49 * sec)


def test_shift_payload_round_trip(spark):
    text = '{"a":{"startTimeUnixNano": "17","endTimeUnixNano":"9","timeUnixNano":5},"observedTimeUnixNano" :"0"}'
    df = spark.createDataFrame([(text,)], "payload string")
    there = df.select(TL.shift_payload_times("payload", F.lit(1000)).alias("payload"))
    back = there.select(TL.shift_payload_times("payload", F.lit(-1000)).alias("payload")).first()["payload"]
    assert there.first()["payload"] == ('{"a":{"startTimeUnixNano":"1017","endTimeUnixNano":"1009","timeUnixNano":5},'
                                        '"observedTimeUnixNano":"1000"}')
    assert back == text.replace('": "', '":"').replace('" :"', '":"')
    assert df.select(TL.min_time_field("payload")).first()[0] == 0


def test_shift_table_round_trip(spark, small_dir):
    week = 604800000000000
    t = spark.read.parquet(f"{small_dir}/otel_traces.parquet")
    shifted = TL.shift_table_times(t, week)
    back = TL.shift_table_times(shifted, -week)
    plain = [c for c in t.columns if c not in ("SpanAttributes", "ResourceAttributes", "Events")]
    key = ["TraceId", "SpanId", "TimestampNs", "Duration"]
    a = sorted(tuple(r) for r in t.select(*plain, F.to_json("Events")).orderBy(*key).collect())
    b = sorted(tuple(r) for r in back.select(*plain, F.to_json("Events")).orderBy(*key).collect())
    assert a == b
    first = shifted.select("Timestamp", "TimestampNs").first()
    assert int(first["Timestamp"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 10**6) == \
        first["TimestampNs"] // 1000


LEVELS = {"p0": 0.0, "p50": 0.5, "p95": 0.95, "p99": 0.99, "p100": 1.0}


def assert_quantiles(df, keys, value):
    """The same as Spark's own percentile."""
    got = {tuple(r)[:len(keys)]: tuple(r)[len(keys):] for r in exact_quantiles(df, keys, value, LEVELS).collect()}
    want = {tuple(r)[:len(keys)]: tuple(r)[len(keys):] for r in df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        *[F.percentile(value, F.lit(q)) for q in LEVELS.values()]).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, nan_ok=True)


def test_exact_quantiles_match_percentile(spark, small_dir):
    traces = spark.read.parquet(f"{small_dir}/otel_traces.parquet")
    assert_quantiles(traces, ["ServiceName"], "Duration")
    assert_quantiles(traces, [], "Duration")


def test_exact_quantiles_of_odd_values(spark):
    inf = float("inf")
    rows = [("mixed", v) for v in (-3.5, -0.001, 0.0, 1e-310, 2.0, 2.0001, 1e300)] + [("same", 7.0)] * 40
    rows += [(None, 1.0), (None, 2.0), ("none", None), ("ends", -inf), ("ends", 1.0), ("ends", inf), ("nan", float("nan"))]
    df = spark.createDataFrame(rows, "k string, v double")
    assert_quantiles(df.where("k IS NULL OR k <> 'ends'"), ["k"], "v")
    ends = exact_quantiles(df.where("k = 'ends'"), ["k"], "v", {"low": 0.0, "mid": 0.5, "high": 1.0}).first()
    assert tuple(ends) == ("ends", -inf, 1.0, inf)
    assert tuple(exact_quantiles(df.where("v > 1e301 AND v < 0"), [], "v", {"a": 0.5}).first()) == (None,)
