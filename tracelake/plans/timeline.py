"""Replay preparation: timed payloads, access-log batches, clamping, rebasing and shifting.

These jobs turn a recording (OTLP archive lines and access-log lines) into a
stream of timed payloads and move it onto a new timeline, for backfills and
test data. The anchor time is an argument, never the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import timeline as TL
from tracelake.operators.ranking import global_rank
from tracelake.session import materialize, run_dir, spread
from tracelake.sources import access_log as A
from tracelake.sources.otlp import encode_log_batches
from tracelake.sources.sinks import write_payloads
from tracelake.tables import read_table

BATCH_SIZE = 50
SIGNALS = ("traces", "logs", "metrics", "nginx")
# 2027-01-01T00:00:00Z in epoch nanoseconds: the default replay anchor.
DEFAULT_ANCHOR_NS = 1798761600000000000
ONE_WEEK_NS = 604800000000000


def payload_min_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Recorded payload lines with their earliest quoted nanosecond time."""
    payloads = spread(read_table(spark, root, "otlp_payloads"), "archive", "member", "line_no")
    return TL.payload_min_timestamps(payloads)


def _accepted_access(spark: SparkSession, root: str) -> DataFrame:
    return A.parse_access_lines(spread(read_table(spark, root, "access_lines"), "file", "line_no"))


def access_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Accepted access lines ranked by time (then file, line) and cut into batches of ``size``."""
    ok = A.accepted(_accepted_access(spark, root)).select("file", "line_no", A.ts_ns(F.col("ts")).alias("ts_ns"))
    out = TL.assign_batches(ok, ["ts_ns", "file", "line_no"], size)
    return out.select("file", "line_no", "ts_ns", "seq", "batch_no", "batch_ts_ns")


def access_log_to_otlp_batches(spark: SparkSession, root: str, size: int = BATCH_SIZE) -> DataFrame:
    """Time-ordered OTLP log envelopes of ``size`` access records each, as a replay sends them."""
    records = A.replay_records(_accepted_access(spark, root)).select("file", "line_no", "ts_ns", "record")
    ranked = global_rank(records, ["ts_ns", "file", "line_no"], seq_col="seq")
    ranked = ranked.withColumn("batch_no", F.floor(F.col("seq") / F.lit(size)).cast("long"))
    out = encode_log_batches(ranked, "batch_no", "seq")
    return out.select("batch_no", F.lit("nginx").alias("signal"), "ts_ns", "records", "payload")


def merged_signals(spark: SparkSession, root: str, signals=SIGNALS) -> DataFrame:
    """Recorded payloads and access-log batches as one timed stream of (signal, ts_ns, payload)."""
    return TL.merge_signals(payload_min_timestamps(spark, root), access_log_to_otlp_batches(spark, root),
                            signals=signals)


def merge_signals(spark: SparkSession, root: str) -> DataFrame:
    """All four signals merged into one timed stream."""
    return merged_signals(spark, root)


def merged_times(spark: SparkSession, root: str) -> DataFrame:
    """Signal and time of everything that ``merged_signals`` returns, stored without the payloads."""
    batches = access_batches(spark, root).groupBy("batch_no").agg(F.min("ts_ns").alias("ts_ns"))
    return materialize(payload_min_timestamps(spark, root).select("signal", "ts_ns")
                       .unionByName(batches.select(F.lit("nginx").alias("signal"), "ts_ns")))


def clamp_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Merged payloads with times clamped to the 5th-95th percentile range."""
    clamped = TL.clamp_timestamps(merged_signals(spark, root), merged_times(spark, root))
    return clamped.select("signal", "ts_ns", "sort_ts_ns", "payload")


def timeline_summary(spark: SparkSession, root: str, cycle_s: float = 600) -> DataFrame:
    """Start, end, span and cycle ratio of the clamped timeline, with batches per signal."""
    return TL.timeline_summary(TL.clamp_timestamps(merged_times(spark, root)), cycle_s)


def rebase_recording(spark: SparkSession, root: str, anchor_ns: int = DEFAULT_ANCHOR_NS,
                     cycle_s: float = 600, out: str | None = None) -> DataFrame:
    """Move the recording onto a timeline starting at ``anchor_ns`` and write it by endpoint.

    ``out`` is the folder to write to, a new one unless given; only there are payloads stored.
    """
    times = merged_times(spark, root)
    clamped = TL.clamp_timestamps(merged_signals(spark, root), times)
    summary = TL.timeline_summary(TL.clamp_timestamps(times), cycle_s).select("start_ns", "ratio").first()
    if summary is None:
        rebased = clamped.withColumn("new_ts_ns", F.col("sort_ts_ns")).withColumn("offset_ns", F.lit(0).cast("long"))
    else:
        rebased = TL.rebase_timeline(clamped, summary["start_ns"], summary["ratio"], anchor_ns)
    write_payloads(rebased, out or run_dir(spark, "rebased-payloads"))
    return rebased.select("signal", "ts_ns", "sort_ts_ns", "new_ts_ns", "offset_ns", "payload")


def write_payloads_by_endpoint(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Route the merged payloads to per-endpoint text folders (in ``out``, if given) and return the routed rows."""
    return write_payloads(merged_signals(spark, root), out or run_dir(spark, "payloads"))


def shift_table_timestamps(spark: SparkSession, root: str, offset_ns: int = ONE_WEEK_NS) -> DataFrame:
    """The span table with every time moved by ``offset_ns`` (one week by default)."""
    return TL.shift_table_times(read_table(spark, root, "otel_traces"), offset_ns)
