"""Trace queries: log correlation, per-trace rollups, parent chains, dependencies, anomalies, templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import traces as TR
from tracelake.operators.critical_path import critical_paths
from tracelake.operators.patterns import latency_anomalies, log_templates
from tracelake.plans import common as C
from tracelake.session import spread


def correlate_logs_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every log row joined with the span row(s) it was written in, by trace and span id."""
    out = TR.correlate(C.logs(spark, root), C.traces(spark, root), on="span")
    return out.select(F.col("Timestamp").alias("log_ts"), F.col("ServiceName").alias("log_service"), "SeverityText",
                      "Body", "TraceId", "SpanId", "SpanName", "span_service", "Duration", "StatusCode")


def trace_logs_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per trace: spans, services, failed spans, logs and error logs written within it."""
    return TR.trace_logs_rollup(C.traces(spark, root), C.logs(spark, root))


def trace_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per trace: span/service counts, root operation, start, end, duration, failed spans."""
    return TR.trace_summaries(C.traces(spark, root))


def trace_span_depth(spark: SparkSession, root: str) -> DataFrame:
    """Depth of every span below its trace root and whether the parent chain is complete."""
    return TR.span_depths(C.traces(spark, root))


def trace_critical_path(spark: SparkSession, root: str) -> DataFrame:
    """Per trace the spans that decide its duration, from the root down, with the time each runs alone."""
    return critical_paths(C.traces(spark, root))


def service_dependency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Caller-to-callee service edges with call counts, mean latency and failures."""
    return TR.service_edges(C.traces(spark, root))


def latency_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Spans in the last three days far slower than their operation's first four days."""
    return latency_anomalies(C.traces(spark, root), "2026-03-02T00:00:00Z", "2026-03-06T00:00:00Z",
                             "2026-03-06T00:00:00Z", "2026-03-09T00:00:00Z")


def log_pattern_templates(spark: SparkSession, root: str) -> DataFrame:
    """Log message templates per service, most frequent first."""
    logs = spread(C.logs(spark, root).select("ServiceName", "Body", "Timestamp"))
    return log_templates(logs).orderBy(F.desc("count"), "ServiceName", "template")
