"""Declared schemas of the telemetry tables and how to load them.

Every table is a Parquet dataset named after the signal (``otel_traces``,
``otel_logs``, ``otel_metrics_<type>``, ...). Schemas are declared, never
inferred, so the reader skips inference and column pruning is exact.
Times are ``timestamp`` (microseconds, UTC); ``TimestampNs`` keeps the exact
epoch nanoseconds next to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DBL = T.DoubleType()
TS = T.TimestampType()
ATTRS = T.MapType(T.StringType(), T.StringType())


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


EVENT = T.StructType([_f("Timestamp", TS), _f("Name", STR), _f("Attributes", ATTRS)])

TRACES = T.StructType([
    _f("Timestamp", TS), _f("TraceId", STR), _f("SpanId", STR), _f("ParentSpanId", STR),
    _f("SpanName", STR), _f("SpanKind", STR), _f("ServiceName", STR), _f("Duration", LONG),
    _f("StatusCode", STR), _f("StatusMessage", STR), _f("SpanAttributes", ATTRS),
    _f("ResourceAttributes", ATTRS), _f("ScopeName", STR), _f("Events", T.ArrayType(EVENT)),
    _f("TimestampNs", LONG),
])

LOGS = T.StructType([
    _f("Timestamp", TS), _f("TimestampTime", TS), _f("TraceId", STR), _f("SpanId", STR),
    _f("SeverityText", STR), _f("SeverityNumber", T.ShortType()), _f("ServiceName", STR),
    _f("Body", STR), _f("LogAttributes", ATTRS), _f("ResourceAttributes", ATTRS),
    _f("ScopeName", STR), _f("TimestampNs", LONG),
])

_METRIC_HEAD = [_f("TimeUnix", TS), _f("MetricName", STR), _f("MetricDescription", STR),
                _f("MetricUnit", STR), _f("ServiceName", STR)]

METRICS_GAUGE = T.StructType(_METRIC_HEAD + [
    _f("Value", DBL), _f("Attributes", ATTRS), _f("ResourceAttributes", ATTRS), _f("TimestampNs", LONG),
])

METRICS_SUM = T.StructType(list(METRICS_GAUGE.fields) + [_f("AggregationTemporality", INT)])

METRICS_HISTOGRAM = T.StructType(_METRIC_HEAD + [
    _f("AggregationTemporality", INT), _f("Count", LONG), _f("Sum", DBL),
    _f("BucketCounts", T.ArrayType(LONG)), _f("ExplicitBounds", T.ArrayType(DBL)),
    _f("Attributes", ATTRS), _f("ResourceAttributes", ATTRS), _f("TimestampNs", LONG),
])

QUANTILE_VALUE = T.StructType([_f("Quantile", DBL), _f("Value", DBL)])

METRICS_SUMMARY = T.StructType(_METRIC_HEAD + [
    _f("AggregationTemporality", INT), _f("Count", LONG), _f("Sum", DBL),
    _f("ValueAtQuantiles", T.ArrayType(QUANTILE_VALUE)),
    _f("Attributes", ATTRS), _f("ResourceAttributes", ATTRS), _f("TimestampNs", LONG),
])

METRICS_EXP_HISTOGRAM = T.StructType([
    _f("TimeUnix", TS), _f("MetricName", STR), _f("MetricUnit", STR), _f("ServiceName", STR),
    _f("AggregationTemporality", INT), _f("Count", LONG), _f("Sum", DBL), _f("Scale", INT),
    _f("ZeroCount", LONG), _f("PositiveOffset", INT), _f("PositiveBucketCounts", T.ArrayType(LONG)),
    _f("Attributes", ATTRS), _f("ResourceAttributes", ATTRS), _f("TimestampNs", LONG),
])

OTLP_PAYLOADS = T.StructType([_f("archive", STR), _f("member", STR), _f("line_no", LONG), _f("payload", STR)])

ACCESS_LINES = T.StructType([_f("file", STR), _f("line_no", LONG), _f("line", STR)])

LOG_STREAM = T.StructType([
    _f("timestamp", TS), _f("type", STR), _f("_service", STR), _f("span_name", STR),
    _f("_duration", DBL), _f("severity_text", STR), _f("_hdx_body", STR),
    _f("_string_attributes", ATTRS), _f("_number_attributes", T.MapType(STR, DBL)),
])

LOG_HISTORY = T.StructType([_f("Timestamp", TS), _f("ServiceName", STR), _f("SeverityText", STR),
                            _f("SeverityNumber", T.ShortType())])

SCHEMAS: dict[str, T.StructType] = {
    "otel_traces": TRACES,
    "otel_logs": LOGS,
    "otel_metrics_gauge": METRICS_GAUGE,
    "otel_metrics_sum": METRICS_SUM,
    "otel_metrics_histogram": METRICS_HISTOGRAM,
    "otel_metrics_summary": METRICS_SUMMARY,
    "otel_metrics_exp_histogram": METRICS_EXP_HISTOGRAM,
    "otlp_payloads": OTLP_PAYLOADS,
    "access_lines": ACCESS_LINES,
    "log_stream": LOG_STREAM,
    "log_history": LOG_HISTORY,
}

# Metric type label -> table name.
METRIC_TABLES = {
    "gauge": "otel_metrics_gauge",
    "sum": "otel_metrics_sum",
    "histogram": "otel_metrics_histogram",
    "summary": "otel_metrics_summary",
    "exponential_histogram": "otel_metrics_exp_histogram",
}

# Time column of each signal table.
TIME_COLUMN = {
    "otel_traces": "Timestamp",
    "otel_logs": "Timestamp",
    **{t: "TimeUnix" for t in METRIC_TABLES.values()},
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` or a folder ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def source_table(kind: str, metric_type: str | None = None, metric_name: str | None = None) -> str:
    """Table of a source kind: ``trace``, ``log`` or ``metric`` (which needs a type and a name)."""
    if kind in ("trace", "log"):
        return f"otel_{kind}s"
    if kind != "metric":
        raise ValueError(f"unknown source {kind!r}; use trace, log or metric")
    if metric_type not in METRIC_TABLES or not metric_name:
        raise ValueError(f"a metric source needs a metric_name and a metric_type of {', '.join(METRIC_TABLES)}")
    return METRIC_TABLES[metric_type]


def load_source(spark: SparkSession, root: str, kind: str, metric_type: str | None = None,
                metric_name: str | None = None) -> DataFrame:
    """Rows of a source; those of a metric source are the points of that metric."""
    df = read_table(spark, root, source_table(kind, metric_type, metric_name))
    return df.filter(df["MetricName"] == metric_name) if kind == "metric" else df
