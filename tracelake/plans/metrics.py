"""Metric queries: counter rates, histogram and summary increases and quantiles, last values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import eq
from tracelake.functions.scalars import floor_time
from tracelake.operators import metrics as M
from tracelake.plans import common as C
from tracelake.tables import read_table

SERIES_COLS = ["MetricName", "ServiceName", "Attributes", "ResourceAttributes"]


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Increase and per-second rate between consecutive points of every cumulative counter series."""
    sums = read_table(spark, root, "otel_metrics_sum").filter(F.col("AggregationTemporality") == 2)
    out = M.counter_delta(sums.select(*SERIES_COLS, "TimestampNs", "Value"))
    return out.select(*SERIES_COLS, "TimestampNs", "Value", "delta", "rate_per_s")


def histogram_deltas(spark: SparkSession, root: str, metric: str | None = None) -> DataFrame:
    """Per-bucket increases of every histogram series according to its temporality."""
    hist = read_table(spark, root, "otel_metrics_histogram")
    if metric is not None:
        hist = hist.filter(eq("MetricName", metric))
    out = M.histogram_delta(hist.select(*SERIES_COLS, "TimestampNs", "AggregationTemporality", "Count", "Sum",
                                        "BucketCounts", "ExplicitBounds"))
    return out.select(*SERIES_COLS, "TimestampNs", "ExplicitBounds", "delta_counts", "delta_count", "delta_sum")


def histogram_quantiles_over_time(spark: SparkSession, root: str, metric: str = "rpc.server.duration") -> DataFrame:
    """Hourly count, mean and p50/p95/p99 per service from merged histogram bucket increases."""
    hist = read_table(spark, root, "otel_metrics_histogram").select(
        *SERIES_COLS, "TimestampNs", "AggregationTemporality", "Count", "Sum", "BucketCounts", "ExplicitBounds")
    return M.histogram_series(hist, metric, C.HOUR, ["ServiceName"])


def exp_histogram_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, mean, p50 and p95 per service of exponential histograms via explicit bounds."""
    return M.exp_histogram_series(read_table(spark, root, "otel_metrics_exp_histogram"), None, C.HOUR,
                                  ["ServiceName"])


def summary_means_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, sum and mean per service and summary metric from cumulative increases."""
    s = read_table(spark, root, "otel_metrics_summary").select(*SERIES_COLS, "TimestampNs", "Count", "Sum")
    return M.summary_series(s, None, C.HOUR, ["ServiceName", "MetricName"])


def delta_counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals of delta counters per metric, service and outcome attribute."""
    df = read_table(spark, root, "otel_metrics_sum").filter(F.col("AggregationTemporality") == 1)
    return df.groupBy(floor_time("TimeUnix", C.HOUR).alias("bucket_start"), "MetricName", "ServiceName",
                      F.col("Attributes")["outcome"].alias("outcome")).agg(
        F.sum("Value").alias("total"), F.count(F.lit(1)).alias("points"))


def last_value_per_series(spark: SparkSession, root: str) -> DataFrame:
    """Most recent value of every gauge series (greatest time, then greatest value; NaN is greatest)."""
    g = C.gauges(spark, root)
    out = g.groupBy("MetricName", "ServiceName", M.map_key("Attributes").alias("_ka"),
                    M.map_key("ResourceAttributes").alias("_kr")).agg(
        F.max(F.struct("TimestampNs", "Value", "TimeUnix")).alias("_last"), F.count(F.lit(1)).alias("points"))
    return out.select("MetricName", "ServiceName", F.map_from_entries("_ka").alias("Attributes"),
                      F.map_from_entries("_kr").alias("ResourceAttributes"), F.col("_last")["TimeUnix"].alias("last_ts"),
                      F.col("_last")["Value"].alias("last_value"), "points")
