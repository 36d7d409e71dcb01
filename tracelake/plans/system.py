"""System metrics dashboard: host and container utilisation gauges and network I/O.

Gauge means skip NaN points (a failed scrape) like NULLs but still count them
as points. Buckets are UTC hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import eq, isin
from tracelake.operators.charts import Series, kpi, table, timeseries, to_long, union_all
from tracelake.plans import common as C
from tracelake.tables import read_table


def gauge_means(gauges: DataFrame, metrics) -> DataFrame:
    """Hourly mean of each listed gauge over all its series (NaN skipped) and its point count."""
    df = gauges.filter(isin("MetricName", metrics))
    return timeseries(df, Series("avg", "Value", alias="avg_value", skip_nan=True),
                      Series("count", alias="points"), every=C.HOUR, group_by=["MetricName"], time_col="TimeUnix")


def gauge_means_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the five dashboard gauges."""
    return gauge_means(C.gauges(spark, root), C.DASHBOARD_GAUGES)


def system_metrics_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Whole-range means of host CPU, host memory, container CPU and container memory, in one scan."""
    df = C.gauges(spark, root).filter(isin("MetricName", [C.HOST_CPU, C.HOST_MEMORY, C.CONTAINER_CPU,
                                                          C.CONTAINER_MEMORY]))
    return kpi(df,
               Series("avg", "Value", where=eq("MetricName", C.HOST_CPU), alias="cpu_utilization", skip_nan=True),
               Series("avg", "Value", where=eq("MetricName", C.HOST_MEMORY), alias="memory_utilization",
                      skip_nan=True),
               Series("avg", "Value", where=eq("MetricName", C.CONTAINER_CPU), alias="container_cpu",
                      skip_nan=True),
               Series("avg", "Value", where=eq("MetricName", C.CONTAINER_MEMORY),
                      alias="container_memory_percent", skip_nan=True))


def network_io_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly literal sum of the stored network counter values (not differenced; see counter_rates)."""
    df = read_table(spark, root, "otel_metrics_sum").filter(eq("MetricName", C.NETWORK_IO))
    return timeseries(df, Series("sum", "Value", alias="value_sum"), every=C.HOUR, time_col="TimeUnix")


def gauge_by_service_table(spark: SparkSession, root: str) -> DataFrame:
    """Table tile: mean container CPU per service, largest first."""
    df = C.gauges(spark, root).filter(eq("MetricName", C.CONTAINER_CPU))
    return table(df, Series("avg", "Value", alias="avg_value", skip_nan=True), Series("count", alias="points"),
                 group_by=["ServiceName"])


def system_metrics_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All eight system tiles as long rows."""
    means = gauge_means(C.gauges(spark, root), [C.HOST_CPU, C.HOST_MEMORY, C.CONTAINER_CPU])
    return union_all([
        to_long(system_metrics_kpis(spark, root), "system_metrics_kpis",
                ["cpu_utilization", "memory_utilization", "container_cpu", "container_memory_percent"]),
        to_long(network_io_over_time(spark, root), "network_io_over_time", ["value_sum"], bucket="bucket_start"),
        to_long(means, "gauge_means_over_time", ["avg_value"], bucket="bucket_start", group="MetricName"),
    ])


def metric_series_key(*map_cols: str):
    """Orderable, hashable stand-in for map columns (maps can't be grouping or window keys)."""
    return [F.array_sort(F.map_entries(F.col(m))).alias(f"_{m}_entries") for m in map_cols]
