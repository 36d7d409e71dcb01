"""Live views over arriving telemetry: tail, windowed charts and ingest statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.scalars import every_seconds, floor_time, ns_to_timestamp, strict_json
from tracelake.operators.timeline import min_time_field


def live_tail(stream: DataFrame, fields: list[str], where: Column) -> DataFrame:
    """Matching events as they arrive: a stateless filter and projection (append mode)."""
    return stream.filter(where).select(*fields)


def live_timeseries(stream: DataFrame, every: str = "5 minutes", watermark: str = "10 minutes",
                    group_by=("ServiceName",), time_col: str = "Timestamp") -> DataFrame:
    """Tumbling-window counts kept up to date; rows behind the watermark may be dropped.

    Windows are epoch-aligned. The watermark follows the exact time in
    ``TimestampNs``, from which a row's ``time_col`` can differ. Counts are
    therefore kept per window of both times; ``window_totals`` adds them up. The
    state of a window is dropped once the watermark passes its end, so state
    stays bounded on an endless stream.
    """
    counted = (stream.withColumn("exact_time", ns_to_timestamp("TimestampNs")).withWatermark("exact_time", watermark)
               .groupBy(F.window("exact_time", every).alias("w"), floor_time(time_col, every).alias("window_start"), *group_by)
               .agg(F.count(F.lit(1)).alias("logs")))
    return counted.select(F.col("w.start").alias("exact_start"), "window_start", *group_by, "logs")


def window_totals(latest: DataFrame, group_by=("ServiceName",)) -> DataFrame:
    """The chart of ``live_timeseries`` from the last reported counts."""
    return latest.groupBy("window_start", *group_by).agg(F.sum("logs").alias("logs"))


def ingest_stats(payloads: DataFrame, every: str = "1 hour") -> DataFrame:
    """Payload lines, undecodable lines and lines per second per signal and window of recorded time.

    Only lines of the signal members with a time field count; a line is an
    error when it is not one complete JSON object.
    """
    members = ("traces.json", "logs.json", "metrics.json")
    df = payloads.filter(F.col("member").isin(*members) & ~F.col("payload").rlike(r"^\s*$"))
    df = df.select(F.regexp_replace("member", r"\.json$", "").alias("signal"),
                   min_time_field("payload").alias("ts_ns"),
                   strict_json("payload", T.MapType(T.StringType(), T.StringType())).isNull().alias("error"))
    df = df.filter(F.col("ts_ns").isNotNull())
    out = (df.groupBy("signal", F.window(ns_to_timestamp("ts_ns"), every).alias("w"))
           .agg(F.count(F.lit(1)).alias("payloads"), F.count_if("error").alias("errors")))
    out = out.select("signal", F.col("w.start").alias("window_start"), "payloads", "errors")
    return out.withColumn("payloads_per_second", F.col("payloads") / F.lit(float(every_seconds(every))))
