"""The chain of spans that decides how long each trace takes.

Both passes over the span tree use pointer doubling: the number of distributed
joins grows with the logarithm of the deepest chain. Nothing gathers a trace, or
the children of one span, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.slices import HOUR_NS, with_earlier
from tracelake.operators.traces import distinct_spans
from tracelake.session import materialize


def branch_ends(spans: DataFrame) -> DataFrame:
    """Return id and ``last``: the latest ``end`` of each span and all its descendants.

    ``spans`` has id, ``parent`` (the parent's id, null without one) and ``end``. After each
    round a span knows the latest end of twice as many generations below it, and the
    ancestor (``jump``) twice as far above it. Spans whose parents form a circle never run
    out of ancestors; they are left once a round brings no other span to its end.
    """
    state = spans.select("id", F.col("parent").alias("jump"), F.col("end").alias("last"))
    before, moving = None, state.where("jump IS NOT NULL").count()
    while moving and moving != before:
        below = state.where("jump IS NOT NULL").groupBy(F.col("jump").alias("id")).agg(F.max("last").alias("below"))
        above = state.where("jump IS NOT NULL").select(F.col("id").alias("jump"), F.col("jump").alias("further"))
        state = materialize(state.join(below, "id", "left").join(above, "jump", "left").select(
            "id", F.col("further").alias("jump"), F.greatest("last", "below").alias("last")))
        before, moving = moving, state.where("jump IS NOT NULL").count()
    return state.drop("jump")


def _from_root(chosen: DataFrame) -> DataFrame:
    """Number the spans of every chain of ``chosen`` that starts at a root; each span has one chosen child at most."""
    done = chosen.where("parent IS NULL").select("id", F.lit(0).alias("position"))
    moving = chosen.where("parent IS NOT NULL").select("id", F.col("parent").alias("jump"), F.lit(1).alias("position"))
    before, left = None, moving.count()
    while left and left != before:
        target = done.withColumn("further", F.lit(None).cast("long")).unionByName(
            moving.withColumnRenamed("jump", "further")).select(F.col("id").alias("jump"), "further", F.col("position").alias("above"))
        # The inner join drops spans whose ancestor wasn't chosen.
        stepped = materialize(moving.join(target, "jump").select(
            "id", F.col("further").alias("jump"), (F.col("position") + F.col("above")).alias("position")))
        done, moving = done.unionByName(stepped.where("jump IS NULL").drop("jump")), stepped.where("jump IS NOT NULL")
        before, left = left, moving.count()
    return done


def covered_by_children(spans: DataFrame, path: DataFrame) -> DataFrame:
    """For spans of ``path`` that have children: id and ``covered``, the time in which any child runs."""
    parents = spans.join(path, "id").select(F.col("id").alias("parent"), F.col("start").alias("from"), F.col("end").alias("to"))
    runs = spans.join(parents, "parent").select(
        F.col("parent").alias("id"), F.greatest("start", "from").alias("start"), F.least("end", "to").alias("end")).where("end > start")
    runs = with_earlier(runs, [F.col("id")], "start", ["start"], F.col("end"), "reached", largest=True, slice_ns=HOUR_NS)
    # Only what lies behind the latest end so far is new.
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    return runs.groupBy("id").agg(F.sum(new).alias("covered"))


def numbered_spans(traces: DataFrame) -> DataFrame:
    """Each span once, with a number ``id`` that grows with its SpanId."""
    key = ["SpanId", "TraceId"]
    return materialize(distinct_spans(traces.repartitionByRange(*key), "ParentSpanId", "ServiceName", "SpanName", "TimestampNs", "Duration")
                       .sortWithinPartitions(*key).withColumn("id", F.monotonically_increasing_id()))


def critical_paths(traces: DataFrame) -> DataFrame:
    """Per trace the path from the root that always follows the branch that ends last.

    A branch is a span with all its descendants. Of several roots (spans without a parent
    id) the path takes the one whose branch ends last; ties go to the smallest SpanId.
    ``position`` counts from 0 at the root, and ``self_ns`` is the time of the span's own
    run in which no child runs. Repeated spans count once. Traces without a root give no rows.
    """
    spans = numbered_spans(traces)
    # Texts are compared once, to find each span's parent; all later steps move numbers only.
    timed = spans.select("id", F.col("TimestampNs").alias("start"), (F.col("TimestampNs") + F.col("Duration")).alias("end"),
                         "TraceId", F.when(F.col("ParentSpanId") != "", F.col("ParentSpanId")).alias("above"))
    parents = spans.select("TraceId", F.col("SpanId").alias("above"), F.col("id").alias("parent"))
    # A span whose parent isn't stored hangs on no root, so no path leads to it.
    children = materialize(timed.where("above IS NOT NULL").join(parents, ["TraceId", "above"]).select("id", "parent", "start", "end"))
    roots = timed.where("above IS NULL")
    tree = children.unionByName(roots.select("id", F.lit(None).cast("long").alias("parent"), "start", "end"))
    ends = branch_ends(tree)
    latest = F.min(F.struct((-F.col("last")).alias("last"), "id"))["id"].alias("id")
    first = roots.select("id", "TraceId").join(ends, "id").groupBy("TraceId").agg(latest).select("id", F.lit(None).cast("long").alias("parent"))
    chosen = materialize(children.select("id", "parent").join(ends, "id").groupBy("parent").agg(latest).unionByName(first))
    path = materialize(_from_root(chosen))
    own = path.join(covered_by_children(tree, path.select("id")), "id", "left")
    return (spans.where("TraceId IS NOT NULL AND SpanId IS NOT NULL").join(own, "id")
            .select("TraceId", "position", "SpanId", "ServiceName", "SpanName", "Duration",
                    (F.col("Duration") - F.coalesce("covered", F.lit(0))).alias("self_ns")))
