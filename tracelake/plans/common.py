"""Names shared by the ready-made queries: services, span names, metrics, thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import eq, severity
from tracelake.tables import read_table

# Edge proxy service name used by the access-log collector.
PROXY_SERVICE = "nginx-demo"
# The checkout service and the span name of a placed order.
CHECKOUT_SERVICE = "checkout"
ORDER_SPAN = "oteldemo.CheckoutService/PlaceOrder"
# Backend services called by checkout.
BACKEND_SERVICES = ("payment", "cart", "shipping", "currency")
# Span status of a failed span.
STATUS_ERROR = "STATUS_CODE_ERROR"
# Gauges shown on the dashboards.
HOST_CPU = "system.cpu.utilization"
HOST_MEMORY = "system.memory.utilization"
CONTAINER_CPU = "container.cpu.utilization"
CONTAINER_MEMORY = "container.memory.percent"
CACHE_MEMORY = "redis.memory.used"
DASHBOARD_GAUGES = (HOST_CPU, HOST_MEMORY, CONTAINER_CPU, CONTAINER_MEMORY, CACHE_MEMORY)
NETWORK_IO = "system.network.io"

HOUR = "1 hour"


def traces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "otel_traces")


def logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "otel_logs")


def gauges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "otel_metrics_gauge")


def is_error_log():
    return severity("error", "SeverityText")


def is_failed_span():
    return eq("StatusCode", STATUS_ERROR)


def proxy_logs(spark: SparkSession, root: str) -> DataFrame:
    """Access-log records of the edge proxy as the collector stores them."""
    df = logs(spark, root)
    return df.filter(eq("ServiceName", PROXY_SERVICE))


def status_col():
    return F.col("LogAttributes")["status"]
