"""Trace analysis: log-span correlation, per-trace rollups, parent chains and service edges.

Trace data has a hot key: one long-lived consumer trace can hold a large share
of all spans, all under a single root. The operators therefore

* aggregate per trace with algebraic aggregates only (counts, min/max, distinct
  counts), so the partial aggregate in each task collapses the hot trace before
  the shuffle;
* join on (TraceId, SpanId), which is unique per span, rather than on TraceId alone;
* leave a shared parent (many children of one root) to Spark's skew-join
  handling: the parent side has one row per key, so the children's partition can be split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions.filters import severity
from tracelake.session import materialize

ERROR_STATUS = "STATUS_CODE_ERROR"


def distinct_spans(traces: DataFrame, *cols: str) -> DataFrame:
    """Each (TraceId, SpanId) once; re-sent copies are identical, so any copy will do."""
    keep = ["TraceId", "SpanId", *[c for c in cols if c not in ("TraceId", "SpanId")]]
    return traces.select(*keep).dropDuplicates(["TraceId", "SpanId"])


def correlate(logs: DataFrame, traces: DataFrame, on: str = "span", how: str = "inner") -> DataFrame:
    """Attach logs to their span (``on='span'``) or keep logs of known traces (``on='trace'``).

    Empty ids never match. For span level every matching pair of stored rows is
    returned: all log columns plus the span's SpanName, ``span_service``,
    Duration and StatusCode.
    """
    lg = logs.filter((F.col("TraceId") != "") & (F.col("SpanId") != "" if on == "span" else F.lit(True)))
    if on == "trace":
        known = traces.filter(F.col("TraceId") != "").select("TraceId").distinct()
        return lg.join(known, "TraceId", "left_semi")
    sp = traces.select("TraceId", "SpanId", "SpanName", F.col("ServiceName").alias("span_service"), "Duration",
                       "StatusCode")
    return lg.join(sp, ["TraceId", "SpanId"], how)


def trace_logs_rollup(traces: DataFrame, logs: DataFrame) -> DataFrame:
    """Per trace: spans, services, failed spans, logs and error logs (0 when none)."""
    t = traces.filter(F.col("TraceId") != "").groupBy("TraceId").agg(
        F.count(F.lit(1)).alias("spans"), F.count_distinct("ServiceName").alias("services"),
        F.count_if(F.col("StatusCode") == ERROR_STATUS).alias("failed_spans"))
    lg = logs.filter(F.col("TraceId") != "").groupBy("TraceId").agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(severity("error")).alias("error_logs"))
    out = t.join(lg, "TraceId", "left")
    return out.select("TraceId", "spans", "services", "failed_spans",
                      F.coalesce("logs", F.lit(0)).alias("logs"), F.coalesce("error_logs", F.lit(0)).alias("error_logs"))


def trace_summaries(traces: DataFrame) -> DataFrame:
    """One row per trace: spans, services, root operation, start/end/duration (ns), failed spans."""
    s = distinct_spans(traces, "ParentSpanId", "SpanName", "ServiceName", "TimestampNs", "Duration", "StatusCode")
    out = s.groupBy("TraceId").agg(
        F.count(F.lit(1)).alias("spans"), F.count_distinct("ServiceName").alias("services"),
        F.min(F.when(F.col("ParentSpanId") == "", F.col("SpanName"))).alias("root_name"),
        F.min("TimestampNs").alias("start_ns"), F.max(F.col("TimestampNs") + F.col("Duration")).alias("end_ns"),
        F.count_if(F.col("StatusCode") == ERROR_STATUS).alias("failed_spans"))
    return out.select("TraceId", "spans", "services", "root_name", "start_ns", "end_ns",
                      (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"), "failed_spans")


def span_parents(traces: DataFrame) -> DataFrame:
    """Distinct spans with ``parent_exists``: whether ParentSpanId names a span of the same trace."""
    nodes = distinct_spans(traces, "ParentSpanId")
    present = nodes.select("TraceId", F.col("SpanId").alias("ParentSpanId"), F.lit(True).alias("parent_exists"))
    out = nodes.join(present, ["TraceId", "ParentSpanId"], "left")
    return out.withColumn("parent_exists", F.coalesce("parent_exists", F.lit(False)))


def span_depths(traces: DataFrame) -> DataFrame:
    """Depth of every distinct span following parent links, and whether its chain reaches a root.

    Pointer doubling: each unresolved span keeps a ``jump`` target 2^r links up
    and the number of links ``dist`` to it. Every round joins unresolved spans
    to their jump target's state: a resolved target finishes the span
    (depth = dist + target depth), otherwise the span jumps twice as far. A
    chain longer than the largest trace revisits a span (a cycle): its depth is
    NULL and it is incomplete. Resolved spans are checkpointed once, in the
    round that resolves them; each round rewrites only the spans still moving,
    so the volume written shrinks as chains finish. The number of rounds is
    logarithmic in the deepest chain.
    """
    base = materialize(span_parents(traces))
    bound = base.groupBy("TraceId").count().agg(F.max("count")).first()[0] or 0
    is_root = F.col("ParentSpanId") == ""
    done = is_root | ~F.col("parent_exists")
    start = base.select(
        "TraceId", "SpanId",
        done.alias("done"),
        F.when(done, F.lit(0)).alias("depth"),
        F.when(is_root, F.lit(True)).when(~F.col("parent_exists"), F.lit(False)).alias("complete"),
        F.when(~done, F.col("ParentSpanId")).alias("jump"),
        F.when(~done, F.lit(1)).alias("dist"))
    resolved = [start.filter(F.col("done"))]
    active = start.filter(~F.col("done"))
    while not active.isEmpty():
        state = reduce(DataFrame.unionByName, resolved + [active])
        target = state.select("TraceId", F.col("SpanId").alias("jump"), F.col("done").alias("t_done"),
                              F.col("depth").alias("t_depth"), F.col("complete").alias("t_complete"),
                              F.col("jump").alias("t_jump"), F.col("dist").alias("t_dist"))
        moved = active.join(target, ["TraceId", "jump"], "left")
        finished = F.col("t_done")
        new_dist = F.col("dist") + F.col("t_dist")
        cycle = ~finished & (new_dist > F.lit(bound))
        stepped = materialize(moved.select(
            "TraceId", "SpanId",
            (finished | cycle).alias("done"),
            F.when(finished, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(finished, F.col("t_complete")).when(cycle, F.lit(False)).alias("complete"),
            F.when(~finished & ~cycle, F.col("t_jump")).alias("jump"),
            F.when(~finished & ~cycle, new_dist).alias("dist")))
        resolved.append(stepped.filter(F.col("done")))
        active = stepped.filter(~F.col("done"))
    state = reduce(DataFrame.unionByName, resolved + [active])
    return state.select("TraceId", "SpanId", F.col("depth").cast("int").alias("depth"),
                        F.coalesce(F.col("complete"), F.lit(False)).alias("complete"))


def service_edges(traces: DataFrame) -> DataFrame:
    """Caller -> callee service edges from parent-child links between different services."""
    s = distinct_spans(traces, "ParentSpanId", "ServiceName", "Duration", "StatusCode")
    parents = s.select("TraceId", F.col("SpanId").alias("ParentSpanId"), F.col("ServiceName").alias("caller"))
    child = s.filter(F.col("ParentSpanId") != "")
    edges = child.join(parents, ["TraceId", "ParentSpanId"])
    edges = edges.filter(F.col("caller") != F.col("ServiceName"))
    return edges.groupBy("caller", F.col("ServiceName").alias("callee")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("Duration").alias("avg_duration_ns"),
        F.count_if(F.col("StatusCode") == ERROR_STATUS).alias("failed_calls"))
