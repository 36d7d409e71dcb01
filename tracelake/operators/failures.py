"""Where failures begin, what failed spans have in common, and how busy their containers were."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.slices import HOUR_NS, with_earlier
from tracelake.operators.traces import ERROR_STATUS, distinct_spans
from tracelake.session import materialize


def is_failed() -> Column:
    return F.col("StatusCode") == ERROR_STATUS


def chain_tops(links: DataFrame) -> DataFrame:
    """The last span (``top``) that each span reaches by following ``parent``, and how many links away it is (``hops``).

    ``links`` has TraceId, SpanId and ``parent`` (null where a chain ends). Every round looks
    twice as far up as the one before. A round in which no chain ends leaves only circles and
    spans that lead into them; those are left out.
    """
    done = links.where("parent IS NULL").select("TraceId", "SpanId", F.col("SpanId").alias("top"), F.lit(0).alias("hops"))
    moving = links.where("parent IS NOT NULL").select("TraceId", "SpanId", F.col("parent").alias("top"), F.lit(1).alias("hops"))
    while True:
        reached = done.withColumn("ended", F.lit(True)).union(moving.withColumn("ended", F.lit(False)))
        above = reached.select("TraceId", F.col("SpanId").alias("top"), F.col("top").alias("further"),
                               F.col("hops").alias("more"), "ended")
        stepped = materialize(moving.join(above, ["TraceId", "top"]).select(
            "TraceId", "SpanId", F.col("further").alias("top"), (F.col("hops") + F.col("more")).alias("hops"), "ended"))
        ended = stepped.where("ended").drop("ended")
        if ended.isEmpty():
            return done
        done, moving = done.union(ended), stepped.where("NOT ended").drop("ended")


def error_origins(traces: DataFrame) -> DataFrame:
    """Count failures by the operation where they began and the last caller that they broke.

    A failure begins at a failed span without failed children and surfaces at the last span
    reached over failed parents. Only failed spans are shuffled. Repeated spans count once,
    and failures whose parents form a circle don't count.
    """
    failed = materialize(distinct_spans(traces.where(is_failed()), "ParentSpanId", "ServiceName", "SpanName"))
    present = failed.select("TraceId", F.col("SpanId").alias("ParentSpanId"), F.col("SpanId").alias("parent"))
    links = materialize(failed.select("TraceId", "SpanId", "ParentSpanId").join(
        present.where("ParentSpanId <> ''"), ["TraceId", "ParentSpanId"], "left").select("TraceId", "SpanId", "parent"))
    callers = links.where("parent IS NOT NULL").select("TraceId", F.col("parent").alias("SpanId"))
    origins = chain_tops(links).join(callers, ["TraceId", "SpanId"], "left_anti")
    began = failed.select("TraceId", "SpanId", F.col("ServiceName").alias("origin_service"), F.col("SpanName").alias("origin_name"))
    surfaced = failed.select("TraceId", F.col("SpanId").alias("top"), F.col("ServiceName").alias("surfaced_service"),
                             F.col("SpanName").alias("surfaced_name"))
    return (origins.join(began, ["TraceId", "SpanId"]).join(surfaced, ["TraceId", "top"])
            .groupBy("origin_service", "origin_name", "surfaced_service", "surfaced_name")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("TraceId").alias("traces"), F.max("hops").alias("max_hops")))


def failure_attributes(traces: DataFrame, least_spans: int = 10) -> DataFrame:
    """Attribute values that a service's failed spans carry more often than its other spans.

    Span and resource attributes carried by at least ``least_spans`` spans of the service are
    compared; null values are not. Shares are compared as exact fractions. Repeated spans count once.
    """
    def entries(source: str) -> Column:
        present = F.filter(F.map_entries(source), lambda e: e["value"].isNotNull())
        return F.transform(present, lambda e: F.struct(F.lit(source).alias("source"), e["key"].alias("key"), e["value"].alias("value")))

    sources = ["SpanAttributes", "ResourceAttributes"]
    totals = distinct_spans(traces, "ServiceName", "StatusCode").groupBy("ServiceName").agg(
        F.count_if(is_failed()).alias("all_failed"), F.count_if(~is_failed()).alias("all_others"))
    carried = distinct_spans(traces, "ServiceName", "StatusCode", *sources).select(
        "ServiceName", is_failed().alias("failed"), F.inline(F.concat(*[F.coalesce(entries(s), F.array()) for s in sources])))
    counted = carried.groupBy("ServiceName", "source", "key", "value").agg(
        F.count(F.lit(1)).alias("spans"), F.count_if("failed").alias("failed_spans")).where(F.col("spans") >= least_spans)
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("spans", "failed_spans", "all_failed", "all_others")}
    more_often = exact["failed_spans"] * exact["all_others"] > (F.col("spans") - F.col("failed_spans")).cast("decimal(18,0)") * exact["all_failed"]
    return counted.join(totals.where("all_failed > 0 AND all_others > 0"), "ServiceName").where(more_often).select(
        "ServiceName", "source", "key", "value", "spans", "failed_spans",
        (F.col("failed_spans") / F.col("all_failed")).alias("failed_share"),
        ((F.col("spans") - F.col("failed_spans")) / F.col("all_others")).alias("other_share"))


def load_at_failures(traces: DataFrame, gauges: DataFrame, metrics: list[str]) -> DataFrame:
    """Mean of each metric's latest reading when a service's spans failed, and when its other spans ran.

    A span reads the service's latest point that is not after its start, the greatest of
    several at one time. NaN points don't count, and neither do spans without a reading.
    """
    points = gauges.where(F.col("MetricName").isin(metrics) & ~F.isnan("Value")).select(
        "ServiceName", "MetricName", "TimestampNs", F.lit(False).alias("is_span"), F.lit(False).alias("failed"), "Value")
    measured = points.select("ServiceName", "MetricName").distinct()
    spans = distinct_spans(traces.join(measured, "ServiceName", "left_semi"), "ServiceName", "TimestampNs", "StatusCode")
    spans = spans.join(measured, "ServiceName").select(
        "ServiceName", "MetricName", "TimestampNs", F.lit(True).alias("is_span"), is_failed().alias("failed"),
        F.lit(None).cast("double").alias("Value"))
    events = materialize(points.union(spans))
    read = with_earlier(events, [F.col("ServiceName"), F.col("MetricName")], "TimestampNs", ["TimestampNs", "is_span"],
                        F.col("Value"), "reading", slice_ns=HOUR_NS).where("is_span AND reading IS NOT NULL")
    return read.groupBy("ServiceName", "MetricName").agg(
        F.count_if("failed").alias("failed_spans"), F.count_if(~F.col("failed")).alias("other_spans"),
        F.avg(F.when(F.col("failed"), F.col("reading"))).alias("failed_mean"),
        F.avg(F.when(~F.col("failed"), F.col("reading"))).alias("other_mean"))
