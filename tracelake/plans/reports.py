"""Ready-made reports: each returns a dict of tile title -> DataFrame.

The long-form ``*_dashboard`` queries union these same tiles into one table;
the reports keep one DataFrame per tile for callers that draw them one by one.
Nothing runs until a tile is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import eq
from tracelake.plans import access, checkout, errors, services, system
from tracelake.plans import common as C


def checkout_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The twelve checkout tiles."""
    kpis = checkout.checkout_kpis(spark, root)
    ops = checkout.checkout_operations_over_time(spark, root)
    gauges = system.gauge_means(C.gauges(spark, root), [C.CONTAINER_CPU, C.CACHE_MEMORY])
    return {
        "Total Checkouts": kpis.select("total_checkouts"),
        "Avg Checkout Latency": kpis.select("avg_latency_ns"),
        "P95 Checkout Latency": kpis.select("p95_latency_ns"),
        "Errors": kpis.select("errors"),
        "Checkout Latency Percentiles": checkout.checkout_latency_percentiles(spark, root),
        "Request Throughput": ops.select("bucket_start", "SpanName", "span_count"),
        "Downstream Service Latency": ops.select("bucket_start", "SpanName", "avg_duration_ns"),
        "Errors Over Time": checkout.checkout_errors_over_time(spark, root),
        "Backend Service Latency": checkout.backend_latency_over_time(spark, root),
        "Backend Errors by Service": checkout.backend_errors_over_time(spark, root),
        "Container CPU Utilization": gauges.filter(eq("MetricName", C.CONTAINER_CPU)),
        "Redis Memory Used": gauges.filter(eq("MetricName", C.CACHE_MEMORY)),
    }


def access_log_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine access-log tiles."""
    kpis = access.access_kpis(spark, root)
    over_time = access.access_requests_over_time(spark, root)
    return {
        "Total Requests": kpis.select("total_requests"),
        "Error Count (4xx + 5xx)": kpis.select("error_requests"),
        "Avg Response Time (s)": kpis.select("avg_upstream_s"),
        "Unique Client IPs": kpis.select("unique_client_ips"),
        "Requests Over Time": over_time.select("bucket_start", "requests"),
        "Errors Over Time (4xx + 5xx)": over_time.select("bucket_start", "errors"),
        "Requests by Status Code": access.access_status_over_time(spark, root),
        "Avg Upstream Response Time": over_time.select("bucket_start", "avg_upstream_s"),
        "Status Code Breakdown": access.access_status_breakdown(spark, root),
    }


def system_metrics_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight system-metrics tiles."""
    kpis = system.system_metrics_kpis(spark, root)
    means = system.gauge_means(C.gauges(spark, root), [C.HOST_CPU, C.HOST_MEMORY, C.CONTAINER_CPU])
    return {
        "CPU Utilization": kpis.select("cpu_utilization"),
        "Memory Utilization": kpis.select("memory_utilization"),
        "Container CPU": kpis.select("container_cpu"),
        "Container Memory %": kpis.select("container_memory_percent"),
        "CPU Utilization Over Time": means.filter(eq("MetricName", C.HOST_CPU)),
        "Memory Utilization Over Time": means.filter(eq("MetricName", C.HOST_MEMORY)),
        "Container CPU Usage Over Time": means.filter(eq("MetricName", C.CONTAINER_CPU)),
        "Network I/O (bytes/s)": system.network_io_over_time(spark, root),
    }


def service_tiles(spark: SparkSession, root: str, service: str | None = None) -> dict[str, DataFrame]:
    """Per-service tiles: overview numbers, latency and requests over time by operation, top operations."""
    overview = services.service_overview(spark, root, service)
    ops = services.service_operations_over_time(spark, root, service)
    return {
        "Requests": overview.select("ServiceName", "requests"),
        "Avg Latency": overview.select("ServiceName", "avg_duration_ns"),
        "P99 Latency": overview.select("ServiceName", "p99_duration_ns"),
        "Errors": overview.select("ServiceName", "errors"),
        "Latency by Operation": ops.select("bucket_start", "ServiceName", "SpanName", "avg_duration_ns"),
        "Requests by Operation": ops.select("bucket_start", "ServiceName", "SpanName", "span_count"),
        "Top Operations": services.top_operations(spark, root, service),
    }


def error_tiles(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Error tiles: totals, errors over time by service and signal, error share per service, recent errors."""
    totals = errors.error_totals(spark, root)
    return {
        "Error Logs": totals.select("error_logs"),
        "Failed Spans": totals.select("failed_spans"),
        "Errors Over Time by Service": errors.errors_over_time_by_service(spark, root),
        "Error Ratio by Service": services.error_ratio_by_service(spark, root).orderBy(F.desc("error_ratio")),
        "Recent Error Logs": errors.recent_error_logs(spark, root),
    }
