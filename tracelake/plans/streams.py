"""Streaming jobs run to completion over the stored tables (available-now triggers).

Each job streams a table in stored order, writes through checkpointed sinks in
a fresh folder under the session checkpoint location, and returns the final
sink contents. Run with a processing-time trigger instead, the same functions
keep the tables and charts up to date as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import any_of, phrase, severity
from tracelake.plans.ingest import COUNTS_SCHEMA
from tracelake.session import run_dir
from tracelake.sources.sinks import read_signal
from tracelake.streaming import ingest as SI
from tracelake.streaming import live as LV
from tracelake.streaming.sinks import read_latest, run_all, start_file_sink, start_versioned_sink, stream_table
from tracelake.tables import METRIC_TABLES


def stream_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the access lines as a stream into a date-partitioned log table; return the table."""
    out = run_dir(spark, "stream-access-log")
    lines = stream_table(spark, root, "access_lines")
    run_all(SI.stream_access_log(lines, out, f"{out}/_checkpoints"))
    return read_signal(spark, f"{out}/otel_logs", "otel_logs")


def otlp_stream_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-signal accepted lines, rejected lines and rows written by ``stream_otlp`` under ``out``."""
    ledger = spark.read.parquet(f"{out}/ingest_ledger")
    lines = ledger.groupBy("signal").agg(F.count_if(F.col("status") == "accepted").alias("payloads"),
                                         F.count_if(F.col("status") == "rejected").alias("rejected"))
    tables = {"traces": ["otel_traces"], "logs": ["otel_logs"], "metrics": list(METRIC_TABLES.values())}
    records = None
    for signal, names in tables.items():
        for t in names:
            part = read_signal(spark, f"{out}/{t}", t).agg(F.count(F.lit(1)).alias("records")) \
                .select(F.lit(signal).alias("signal"), "records")
            records = part if records is None else records.unionByName(part)
    records = records.groupBy("signal").agg(F.sum("records").alias("records"))
    signals = spark.createDataFrame([(s,) for s in tables], "signal string")
    out_df = signals.join(lines, "signal", "left").join(records, "signal", "left")
    return out_df.select("signal", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                     for c in ("payloads", "rejected", "records")]).select(
        *[f.name for f in COUNTS_SCHEMA.fields])


def stream_otlp_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the payload lines as a stream into span, log and metric tables; return per-signal counts."""
    out = run_dir(spark, "stream-otlp")
    payloads = stream_table(spark, root, "otlp_payloads")
    run_all(SI.stream_otlp(payloads, out, f"{out}/_checkpoints"))
    return otlp_stream_counts(spark, out)


def live_tail_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error logs (or bodies mentioning an exception) emitted as they arrive; return all emitted rows."""
    out = run_dir(spark, "live-tail")
    logs = stream_table(spark, root, "otel_logs")
    where = any_of(severity("error"), phrase("Body", "exception", ignore_case=True))
    tail = LV.live_tail(logs, ["Timestamp", "ServiceName", "SeverityText", "Body", "TraceId", "SpanId"], where)
    run_all([start_file_sink(tail, f"{out}/tail", f"{out}/_checkpoints/tail")])
    return spark.read.schema(tail.schema).parquet(f"{out}/tail")


def live_timeseries(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute log counts per service with a ten-minute watermark; return the last reported counts."""
    out = run_dir(spark, "live-timeseries")
    chart = LV.live_timeseries(stream_table(spark, root, "otel_logs"), "5 minutes", "10 minutes")
    run_all([start_versioned_sink(chart, f"{out}/chart", f"{out}/_checkpoints/chart")])
    return LV.window_totals(read_latest(spark, f"{out}/chart", chart.schema, ["exact_start", "window_start", "ServiceName"]))


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Hourly payload, error and rate counts per signal over the payload stream; return final counts."""
    out = run_dir(spark, "ingest-stats")
    stats = LV.ingest_stats(stream_table(spark, root, "otlp_payloads"))
    run_all([start_versioned_sink(stats, f"{out}/stats", f"{out}/_checkpoints/stats")])
    return read_latest(spark, f"{out}/stats", stats.schema, ["signal", "window_start"])
