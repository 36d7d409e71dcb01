"""Checkout dashboard: order volume and latency, operations, errors, backends and infrastructure.

Every query takes ``(spark, root)`` where ``root`` is the folder holding the
telemetry tables, and returns a DataFrame. Repeated (re-sent) rows are counted
as stored. Buckets are UTC hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.filters import all_of, eq, isin
from tracelake.operators.charts import Series, combine_one_row, kpi, timeseries, to_long, union_all
from tracelake.plans import common as C
from tracelake.plans.system import gauge_means


def order_spans(traces: DataFrame) -> DataFrame:
    """Spans of placed orders: the checkout service's PlaceOrder operation."""
    return traces.filter(all_of(eq("ServiceName", C.CHECKOUT_SERVICE), eq("SpanName", C.ORDER_SPAN)))


def checkout_error_logs(logs: DataFrame) -> DataFrame:
    return logs.filter(all_of(eq("ServiceName", C.CHECKOUT_SERVICE), C.is_error_log()))


def checkout_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers: orders, mean and p95 order latency (ns), checkout error logs."""
    orders = kpi(order_spans(C.traces(spark, root)),
                 Series("count", alias="total_checkouts"),
                 Series("avg", "Duration", alias="avg_latency_ns"),
                 Series("quantile", "Duration", level=0.95, alias="p95_latency_ns"))
    errors = kpi(checkout_error_logs(C.logs(spark, root)), Series("count", alias="errors"))
    return combine_one_row(orders, errors)


def checkout_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly exact p50/p95/p99 of order span durations (linear interpolation)."""
    return timeseries(order_spans(C.traces(spark, root)),
                      Series("quantile", "Duration", level=0.5, alias="p50_ns"),
                      Series("quantile", "Duration", level=0.95, alias="p95_ns"),
                      Series("quantile", "Duration", level=0.99, alias="p99_ns"),
                      every=C.HOUR)


def checkout_operations_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly span count and mean duration of each checkout operation."""
    df = C.traces(spark, root).filter(eq("ServiceName", C.CHECKOUT_SERVICE))
    return timeseries(df, Series("count", alias="span_count"), Series("avg", "Duration", alias="avg_duration_ns"),
                      every=C.HOUR, group_by=["SpanName"])


def checkout_errors_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly checkout error logs."""
    return timeseries(checkout_error_logs(C.logs(spark, root)), Series("count", alias="errors"),
                      every=C.HOUR, group_by=["ServiceName"])


def backend_latency_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly mean span duration per backend service."""
    df = C.traces(spark, root).filter(isin("ServiceName", C.BACKEND_SERVICES))
    return timeseries(df, Series("avg", "Duration", alias="avg_duration_ns"), every=C.HOUR,
                      group_by=["ServiceName"])


def backend_errors_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly error logs per backend service."""
    df = C.logs(spark, root).filter(all_of(isin("ServiceName", C.BACKEND_SERVICES), C.is_error_log()))
    return timeseries(df, Series("count", alias="errors"), every=C.HOUR, group_by=["ServiceName"])


def checkout_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All twelve checkout tiles as long rows (tile, series, bucket_start, group_value, value)."""
    gauges = gauge_means(C.gauges(spark, root), [C.CONTAINER_CPU, C.CACHE_MEMORY])
    parts = [
        to_long(checkout_kpis(spark, root), "checkout_kpis",
                ["total_checkouts", "avg_latency_ns", "p95_latency_ns", "errors"]),
        to_long(checkout_latency_percentiles(spark, root), "checkout_latency_percentiles",
                ["p50_ns", "p95_ns", "p99_ns"], bucket="bucket_start"),
        to_long(checkout_operations_over_time(spark, root), "checkout_operations_over_time",
                ["span_count", "avg_duration_ns"], bucket="bucket_start", group="SpanName"),
        to_long(checkout_errors_over_time(spark, root), "checkout_errors_over_time", ["errors"],
                bucket="bucket_start", group="ServiceName"),
        to_long(backend_latency_over_time(spark, root), "backend_latency_over_time", ["avg_duration_ns"],
                bucket="bucket_start", group="ServiceName"),
        to_long(backend_errors_over_time(spark, root), "backend_errors_over_time", ["errors"],
                bucket="bucket_start", group="ServiceName"),
        to_long(gauges, "gauge_means_over_time", ["avg_value", "points"], bucket="bucket_start",
                group="MetricName"),
    ]
    return union_all(parts)
