"""Discovery queries: which services, span names, attribute keys, severities and metrics exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import all_of, eq
from tracelake.operators import discovery as D
from tracelake.operators.charts import union_all
from tracelake.plans import common as C
from tracelake.tables import METRIC_TABLES, TIME_COLUMN, read_table

SIGNAL_TABLES = ("otel_traces", "otel_logs", "otel_metrics_gauge", "otel_metrics_sum", "otel_metrics_histogram",
                 "otel_metrics_summary", "otel_metrics_exp_histogram")


def service_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per service in the span ('traces') and log ('logs') tables."""
    return union_all([
        D.service_counts(C.traces(spark, root)).select(F.lit("traces").alias("signal"), "ServiceName", "cnt"),
        D.service_counts(C.logs(spark, root)).select(F.lit("logs").alias("signal"), "ServiceName", "cnt"),
    ])


def span_name_counts(spark: SparkSession, root: str, service: str = C.CHECKOUT_SERVICE) -> DataFrame:
    """Span names of one service with their counts."""
    return D.span_name_counts(C.traces(spark, root), service)


def trace_overview(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the span table."""
    return D.trace_overview(C.traces(spark, root))


def attribute_keys(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """First ``limit`` sorted attribute keys of span, log and resource maps, with rows holding each."""
    t, lg = C.traces(spark, root), C.logs(spark, root)
    return union_all([
        D.attribute_keys(t, "SpanAttributes", "otel_traces.SpanAttributes", limit),
        D.attribute_keys(t, "ResourceAttributes", "otel_traces.ResourceAttributes", limit),
        D.attribute_keys(lg, "LogAttributes", "otel_logs.LogAttributes", limit),
        D.attribute_keys(lg, "ResourceAttributes", "otel_logs.ResourceAttributes", limit),
    ])


def metric_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per gauge metric: samples, min, mean (4 decimals) and max, NaN ignored."""
    return D.metric_ranges(C.gauges(spark, root))


def severity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Log rows per severity text as stored."""
    return D.severity_distribution(C.logs(spark, root))


def signal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, services and time span of every signal table, to confirm a load."""
    return D.signal_counts({name: (read_table(spark, root, name), TIME_COLUMN[name]) for name in SIGNAL_TABLES})


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Matches and time span of three named log filters; empty ones would draw empty charts."""
    filters = {
        "checkout_errors": all_of(eq("ServiceName", C.CHECKOUT_SERVICE), C.is_error_log()),
        "proxy_5xx": all_of(eq("ServiceName", C.PROXY_SERVICE), C.status_col().startswith("5")),
        "gateway_v3": eq("ServiceName", "payment-gateway-v3"),
    }
    return D.series_coverage(C.logs(spark, root), filters)


def metric_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct metric names per metric type, with points and smallest unit."""
    return D.metric_catalog({kind: read_table(spark, root, table) for kind, table in METRIC_TABLES.items()})


def check_values(spark: SparkSession, root: str,
                 wanted=("checkout", "payment-gateway-v3", "Frontend", "nginx-demo")) -> DataFrame:
    """Whether wanted service names occur among span services, with counts and closest match."""
    return D.check_values(C.traces(spark, root), "ServiceName", list(wanted))
