"""Thinning out stored telemetry by whole traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.traces import ERROR_STATUS

ID_DIGITS = 14  # hex digits at the end of a trace id that decide on its sampling


def kept_traces(traces: DataFrame, logs: DataFrame, slow_ns: int = 1_000_000_000, one_in: int = 10) -> DataFrame:
    """The traces to keep: TraceId, reason, weight, spans and logs.

    Traces with a failed span or one longer than ``slow_ns`` stay, and one in ``one_in`` of the others.
    The choice depends on the trace's id and spans alone, so every run and every store chooses
    alike. Weights add up to about the number of all traces. A trace may have spans only or logs
    only; rows without a TraceId belong to none. Repeated spans count once, repeated logs each time.
    """
    first = f"{-(-16 ** ID_DIGITS * (one_in - 1) // one_in):0{ID_DIGITS}x}"
    spans = traces.where("TraceId <> ''").groupBy("TraceId", "SpanId").agg(
        F.max(F.col("StatusCode") == ERROR_STATUS).alias("failed"), F.max(F.col("Duration") > slow_ns).alias("slow"))
    spans = spans.groupBy("TraceId").agg(F.count(F.lit(1)).alias("spans"), F.max("failed").alias("failed"), F.max("slow").alias("slow"))
    records = logs.where("TraceId <> ''").groupBy("TraceId").agg(F.count(F.lit(1)).alias("logs"))
    reason = (F.when(F.col("failed"), "failed").when(F.col("slow"), "slow")
              .when(F.lower(F.right("TraceId", F.lit(ID_DIGITS))) >= first, "sampled"))
    none = F.lit(0).cast("long")
    return (spans.join(records, "TraceId", "full").withColumn("reason", reason).where("reason IS NOT NULL")
            .select("TraceId", "reason", F.when(F.col("reason") == "sampled", one_in).otherwise(1).alias("weight"),
                    F.coalesce("spans", none).alias("spans"), F.coalesce("logs", none).alias("logs")))


def rows_of_traces(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The spans or logs of the traces in ``kept``, and all rows that belong to no trace.

    Rows without a TraceId, often a large share of all logs, are not shuffled.
    """
    inside = rows.where("TraceId <> ''").join(kept.select("TraceId"), "TraceId", "left_semi")
    return inside.select(*rows.columns).union(rows.where("TraceId = '' OR TraceId IS NULL"))
