"""Ingestion jobs: access logs and OTLP archives into signal tables, legacy migration, span merges.

Each job writes to a fresh folder under the session's checkpoint location
(``spark.checkpoint.dir``, a shared file system on a cluster) and returns what
it wrote. Parsed input is checkpointed once so the accepted rows, the rejects
and the counts all come from one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.session import materialize, run_dir, spread
from tracelake.sources import access_log as A
from tracelake.sources import otlp as O
from tracelake.sources.legacy import as_signal_rows, migrate_legacy
from tracelake.sources.otlp_export import export_archive, write_archive_lines
from tracelake.sources.sinks import merge_spans, read_signal, write_signal
from tracelake.tables import METRIC_TABLES, SCHEMAS, read_table

COUNTS_SCHEMA = T.StructType([T.StructField("signal", T.StringType()), T.StructField("payloads", T.LongType()),
                              T.StructField("rejected", T.LongType()), T.StructField("records", T.LongType())])


def load_access_log(lines: DataFrame, out: str, service: str = "nginx-demo") -> DataFrame:
    """Parse access lines, append accepted rows to ``<out>/otel_logs`` and rejects to ``<out>/rejected``.

    Returns the rows now in the log table.
    """
    lines = spread(lines.select("file", "line_no", "line"), "file", "line_no")
    parsed = materialize(A.parse_access_lines(lines))
    write_signal(A.access_to_logs(parsed, service, "collector"), f"{out}/otel_logs", "otel_logs")
    A.rejected(parsed, ["file", "line_no", "line"]).write.mode("append").parquet(f"{out}/rejected")
    return read_signal(lines.sparkSession, f"{out}/otel_logs", "otel_logs")


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw access lines into a log table as the collector stores them."""
    return load_access_log(read_table(spark, root, "access_lines"), run_dir(spark, "access-log"))


def parsed_signal(payloads: DataFrame, signal: str) -> DataFrame:
    """Lines of one signal's member, parsed with its declared envelope schema."""
    lines = payloads.filter(F.col("member") == f"{signal}.json")
    return O.parse_payloads(spread(lines, "archive", "member", "line_no"), signal)


def write_metric_points(points: dict[str, DataFrame], out: str) -> int:
    """Write the points of each metric type to its table; returns how many there were."""
    return sum(write_signal(df.select(*SCHEMAS[METRIC_TABLES[kind]].names), f"{out}/{METRIC_TABLES[kind]}", METRIC_TABLES[kind])
               for kind, df in points.items())


def load_otlp_archive(payloads: DataFrame, out: str) -> DataFrame:
    """Decode recorded OTLP lines into span, log and metric tables under ``out``.

    Every line is parsed once with its member's envelope and checkpointed.
    Blank lines and other members (such as a README) are skipped; lines that
    are not a JSON object with their signal's envelope go to ``<out>/quarantine``
    with archive, member, line_no and reason. Returns per-signal counts of
    accepted lines, rejected lines and rows written.
    """
    spark = payloads.sparkSession
    parsed = materialize(O.parse_all_signals(spread(payloads, "archive", "member", "line_no")))
    (parsed.filter(~F.col("blank") & F.col("reason").isNotNull())
     .select("archive", "member", "line_no", "reason", "payload")
     .write.mode("append").parquet(f"{out}/quarantine"))
    records = {"traces": write_signal(O.decode_traces(O.signal_view(parsed, "traces")), f"{out}/otel_traces", "otel_traces"),
               "logs": write_signal(O.decode_logs(O.signal_view(parsed, "logs")), f"{out}/otel_logs", "otel_logs"),
               "metrics": write_metric_points(O.decode_metrics(O.signal_view(parsed, "metrics")), out)}
    stats = {r["signal"]: r for r in parsed.filter(~F.col("blank")).groupBy("signal").agg(
        F.count_if(F.col("reason").isNull()).alias("ok"), F.count_if(F.col("reason").isNotNull()).alias("bad"))
        .collect()}
    counts = [(sig, int(stats[sig]["ok"]) if sig in stats else 0, int(stats[sig]["bad"]) if sig in stats else 0,
               records[sig]) for sig in O.SIGNALS]
    return spark.createDataFrame(counts, COUNTS_SCHEMA)


def ingest_otlp_archive(spark: SparkSession, root: str) -> DataFrame:
    """Load every recorded archive line into signal tables and report counts per signal."""
    return load_otlp_archive(read_table(spark, root, "otlp_payloads"), run_dir(spark, "otlp-archive"))


def decode_otlp_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log-table rows of the recorded log payloads."""
    return O.decode_logs(parsed_signal(read_table(spark, root, "otlp_payloads"), "logs"))


def decode_otlp_traces(spark: SparkSession, root: str) -> DataFrame:
    """Span-table rows (with events) of the recorded span payloads."""
    return O.decode_traces(parsed_signal(read_table(spark, root, "otlp_payloads"), "traces"))


def decode_otlp_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gauge and sum points of the recorded metric payloads; every metric type is written to its table."""
    parsed = materialize(parsed_signal(read_table(spark, root, "otlp_payloads"), "metrics"))
    out = run_dir(spark, "otlp-metrics")
    write_metric_points(O.decode_metrics(parsed), out)
    return O.gauge_and_sum_points({kind: read_signal(spark, f"{out}/{METRIC_TABLES[kind]}", METRIC_TABLES[kind])
                                   for kind in ("gauge", "sum")})


def export_otlp_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All stored spans and logs as archive lines, also written as gzipped text files of each member (to ``out``, if given)."""
    lines = materialize(export_archive(read_table(spark, root, "otel_traces"), read_table(spark, root, "otel_logs")))
    write_archive_lines(lines, out or run_dir(spark, "otlp-export"))
    return lines


def migrate_legacy_log_stream(spark: SparkSession, root: str) -> DataFrame:
    """Split the legacy store into span and log rows and write each to its table."""
    migrated = materialize(migrate_legacy(read_table(spark, root, "log_stream")))
    out = run_dir(spark, "legacy")
    for table in ("otel_traces", "otel_logs"):
        write_signal(as_signal_rows(migrated, table), f"{out}/{table}", table)
    return migrated


def upsert_spans(spark: SparkSession, root: str) -> DataFrame:
    """Merge the span table into an empty target in two batches, then merge everything again.

    The batches are the spans before and from the midpoint of the table's time
    range (spans without a time go with the second), as an incremental load
    would deliver them. The second full merge inserts nothing: merging is
    idempotent by (TraceId, SpanId).
    """
    traces = read_table(spark, root, "otel_traces")
    target = run_dir(spark, "span-merge")
    lo, hi = traces.agg(F.min("TimestampNs"), F.max("TimestampNs")).first()
    cut = F.lit((lo + (hi - lo) // 2) if lo is not None else 0).cast("long")
    early = F.col("TimestampNs") < cut
    merge_spans(spark, target, traces.filter(early))
    merge_spans(spark, target, traces.filter(~early | F.col("TimestampNs").isNull()))
    merge_spans(spark, target, traces)
    return read_signal(spark, target, "otel_traces")
