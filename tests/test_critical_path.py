"""Critical paths, and values from earlier rows, against plain-Python versions."""

import random

import pytest
from pyspark.sql import functions as F

from tracelake.operators import critical_path
from tracelake.operators.critical_path import critical_paths
from tracelake.operators.slices import HOUR_NS, with_earlier

COLUMNS = ["TraceId", "SpanId", "ParentSpanId", "ServiceName", "SpanName", "TimestampNs", "Duration"]


def plain_paths(rows):
    """{(TraceId, position): (SpanId, self_ns)} from (TraceId, SpanId, ParentSpanId, start, duration)."""
    spans, children, roots = {}, {}, {}
    for trace, span, parent, start, duration in set(rows):
        spans[trace, span] = (start, start + duration)
        (children.setdefault((trace, parent), []) if parent else roots.setdefault(trace, [])).append(span)
    ends = {}
    for trace, found in roots.items():
        order = [(trace, r) for r in found]
        for node in order:
            order.extend((trace, c) for c in children.get(node, ()))
        for node in reversed(order):
            ends[node] = max([spans[node][1], *(ends[trace, c] for c in children.get(node, ()))])
    out = {}
    for trace, options in roots.items():
        position = 0
        while options:
            node = (trace, min(options, key=lambda s: (-ends[trace, s], s)))
            options = children.get(node, [])
            start, end = spans[node]
            reached = free = start
            own = 0
            for a, b in sorted((max(start, spans[trace, c][0]), min(end, spans[trace, c][1])) for c in options):
                if b > a:
                    own += max(0, a - reached)
                    reached = max(reached, b)
            out[trace, position] = (node[1], own + end - max(reached, free))
            position += 1
    return out


def found_paths(df):
    return {(r["TraceId"], r["position"]): (r["SpanId"], r["self_ns"]) for r in critical_paths(df).collect()}


def test_paths_of_made_up_trees(spark):
    rng = random.Random(4)
    rows = [("own time", "r", "", 0, 100), ("own time", "a", "r", 10, 20), ("own time", "b", "r", 20, 30),
            ("own time", "c", "r", 90, 50),
            ("no root", "x", "gone", 0, 5), ("circle", "p", "q", 0, 9), ("circle", "q", "p", 0, 9), ("circle", "r", "", 0, 1),
            ("two roots", "b", "", 0, 10), ("two roots", "a", "", 5, 5), ("two roots", "c", "b", 0, 0)]
    rows += [("chain", f"s{i:02}", f"s{i - 1:02}" if i else "", i, 100 - i) for i in range(37)]
    rows += [("wide", "root", "", 0, 40 * HOUR_NS)]
    rows += [("wide", f"w{i}", "root", rng.randrange(50 * HOUR_NS), rng.randrange(HOUR_NS)) for i in range(600)]
    for t in range(40):
        size = rng.randrange(2, 30)
        rows += [(f"t{t}", f"{i}", f"{rng.randrange(i)}" if i else "", rng.randrange(50), rng.randrange(20)) for i in range(size)]
    df = spark.createDataFrame([(t, s, p, "svc", "op", a, d) for t, s, p, a, d in [*rows, *rows[:20]]], COLUMNS)
    found = found_paths(df)
    assert found == plain_paths(rows)
    assert found["own time", 0] == ("r", 50) and len([k for k in found if k[0] == "chain"]) == 37
    assert found["two roots", 0] == ("a", 5) and ("no root", 0) not in found


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_paths_of_stored_spans(spark, request, folder):
    df = spark.read.parquet(f"{request.getfixturevalue(folder)}/otel_traces.parquet")
    rows = [tuple(r) for r in df.select("TraceId", "SpanId", "ParentSpanId", "TimestampNs", "Duration").collect()]
    assert found_paths(df) == plain_paths(rows)


def test_steps_through_the_tree_carry_numbers_only(spark, monkeypatch):
    steps, plain = [], critical_path.materialize
    monkeypatch.setattr(critical_path, "materialize", lambda df: steps.append(df.dtypes) or plain(df))
    rows = [("t", f"s{i}", f"s{i - 1}" if i else "", "svc", "op", i, 9) for i in range(9)]
    assert len(found_paths(spark.createDataFrame(rows, COLUMNS))) == 9
    assert len(steps) > 4 and {kind for step in steps[1:] for _, kind in step} <= {"bigint", "int"}


def test_earlier_values_cross_slices_and_null_groups(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(-40, 200), rng.randrange(50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, v long").repartition(7)
    for largest in (False, True):
        got = with_earlier(df, [F.col("g")], "t", ["t", "v"], F.col("v"), "found", largest=largest, slice_ns=10).collect()
        expected, before = [], {}
        for g, t, v in sorted(rows, key=lambda r: r[1:]):
            expected.append((g, t, v, before.get(g)))
            before[g] = max(v, before.get(g, v)) if largest else v
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
