"""Service performance: overview, operations, top-k lists, ratios and ranged charts.

An operation is a (ServiceName, SpanName) pair. Latencies are span
``Duration`` in nanoseconds; exact quantiles interpolate linearly at position
q*(n-1) of the sorted values. Buckets are UTC hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import all_of, any_of, eq, time_range, wildcard
from tracelake.functions.formatting import format_value
from tracelake.functions.scalars import duration_ms, numeric_attr, utc_date
from tracelake.operators.charts import Series, aggregate, rank_top, table, timeseries, to_long, top_k, union_all
from tracelake.operators.sketches import approx_quantiles
from tracelake.plans import common as C
from tracelake.plans.checkout import order_spans


def service_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per service: span count, mean and p95 latency in ms (2 decimals, half away from zero)."""
    out = aggregate(C.traces(spark, root), [("ServiceName", F.col("ServiceName"))],
                    (Series("count", alias="span_count"), Series("avg", "Duration", alias="_avg"),
                     Series("quantile", "Duration", level=0.95, alias="_p95")))
    return out.select("ServiceName", "span_count", duration_ms("_avg").alias("avg_latency_ms"),
                      duration_ms("_p95").alias("p95_latency_ms")).orderBy(F.desc("span_count"), "ServiceName")


def service_overview(spark: SparkSession, root: str, service: str | None = None) -> DataFrame:
    """Per service: requests, mean and p99 duration, failed spans."""
    df = C.traces(spark, root)
    if service is not None:
        df = df.filter(eq("ServiceName", service))
    return table(df, Series("count", alias="requests"), Series("avg", "Duration", alias="avg_duration_ns"),
                 Series("quantile", "Duration", level=0.99, alias="p99_duration_ns"),
                 Series("count", where=C.is_failed_span(), alias="errors"), group_by=["ServiceName"])


def service_operations_over_time(spark: SparkSession, root: str, service: str | None = None) -> DataFrame:
    """Hourly span count and mean duration per service and operation."""
    df = C.traces(spark, root)
    if service is not None:
        df = df.filter(eq("ServiceName", service))
    return timeseries(df, Series("count", alias="span_count"), Series("avg", "Duration", alias="avg_duration_ns"),
                      every=C.HOUR, group_by=["ServiceName", "SpanName"])


def top_operations(spark: SparkSession, root: str, service: str | None = None) -> DataFrame:
    """The ten busiest operations with their mean duration."""
    df = C.traces(spark, root)
    if service is not None:
        df = df.filter(eq("ServiceName", service))
    out = top_k(df, ["ServiceName", "SpanName"], Series("count", alias="span_count"), 10,
                Series("avg", "Duration", alias="avg_duration_ns"), rank_col="rank")
    return out.select(F.col("rank").cast("int"), "ServiceName", "SpanName", "span_count", "avg_duration_ns")


def slowest_operations(spark: SparkSession, root: str, min_spans: int = 100) -> DataFrame:
    """The ten operations with the highest exact p95 among those with at least ``min_spans`` spans."""
    ops = aggregate(C.traces(spark, root), [("ServiceName", F.col("ServiceName")), ("SpanName", F.col("SpanName"))],
                    (Series("count", alias="span_count"),
                     Series("quantile", "Duration", level=0.95, alias="p95_duration_ns")))
    ops = ops.filter(F.col("span_count") >= min_spans)
    out = rank_top(ops, [F.desc("p95_duration_ns"), F.asc("ServiceName"), F.asc("SpanName")], 10)
    return out.select(F.col("rank").cast("int"), "ServiceName", "SpanName", "p95_duration_ns", "span_count")


def top_services_timeseries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Hourly span counts for the k services with most spans overall."""
    return timeseries(C.traces(spark, root), Series("count", alias="span_count"), every=C.HOUR,
                      group_by=["ServiceName"], top_groups=k)


def error_ratio_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Per service: failed spans / all spans (two series and their ratio)."""
    out = C.traces(spark, root).groupBy("ServiceName").agg(
        F.count_if(C.is_failed_span()).alias("error_spans"), F.count(F.lit(1)).alias("total_spans"))
    return out.withColumn("error_ratio", F.try_divide(F.col("error_spans").cast("double"),
                                                      F.col("total_spans").cast("double")))


def service_report(spark: SparkSession, root: str, service: str | None = None) -> DataFrame:
    """Per-service report as long rows: overview, operations over time and top operations."""
    pair = F.concat_ws("/", F.col("ServiceName"), F.col("SpanName"))
    return union_all([
        to_long(service_overview(spark, root, service), "service_overview",
                ["requests", "avg_duration_ns", "p99_duration_ns", "errors"], group="ServiceName"),
        to_long(service_operations_over_time(spark, root, service), "service_operations_over_time",
                ["span_count", "avg_duration_ns"], bucket="bucket_start", group=pair),
        to_long(top_operations(spark, root, service), "top_operations", ["span_count", "avg_duration_ns"],
                group=pair),
    ])


def service_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The per-service report over every service."""
    return service_report(spark, root)


def multi_series_tile(spark: SparkSession, root: str) -> DataFrame:
    """Four series per hour in one scan: all spans, failed, checkout spans, frontend p99."""
    return timeseries(C.traces(spark, root),
                      Series("count", alias="all_spans"),
                      Series("count", where=C.is_failed_span(), alias="failed"),
                      Series("count", where=eq("ServiceName", C.CHECKOUT_SERVICE), alias="checkout_spans"),
                      Series("quantile", "Duration", where=eq("ServiceName", "frontend"), level=0.99,
                             alias="frontend_p99_ns"),
                      every=C.HOUR)


def time_range_slice(spark: SparkSession, root: str, start: str = "2026-03-04T00:00:00Z",
                     end: str = "2026-03-05T00:00:00Z") -> DataFrame:
    """Spans in [start, end) per service: count and total duration."""
    df = time_range(C.traces(spark, root), start, end)
    return df.groupBy("ServiceName").agg(F.count(F.lit(1)).alias("spans"),
                                         F.sum("Duration").alias("total_duration_ns"))


def wildcard_service_search(spark: SparkSession, root: str) -> DataFrame:
    """Failed spans of services matching 'frontend-*' or exactly 'cart', per service and operation."""
    pred = all_of(any_of(wildcard("ServiceName", "frontend-*"), eq("ServiceName", "cart")), C.is_failed_span())
    return C.traces(spark, root).filter(pred).groupBy("ServiceName", "SpanName").agg(
        F.count(F.lit(1)).alias("spans"))


def numeric_attribute_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Daily order count, orders with an amount, p95 and mean of the order amount text attribute."""
    df = order_spans(C.traces(spark, root)).select(
        utc_date("Timestamp").alias("day"), numeric_attr("SpanAttributes", "app.order.amount").alias("amount"))
    return aggregate(df, [("day", F.col("day"))],
                     (Series("count", alias="orders"), Series("count", where=F.col("amount").isNotNull(),
                                                              alias="with_amount"),
                      Series("quantile", "amount", level=0.95, alias="p95_amount"),
                      Series("avg", "amount", alias="avg_amount")))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based p50/p95/p99 per service (rank error below 0.1% of n), exact span counts."""
    out = C.traces(spark, root).groupBy("ServiceName").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("Duration", [0.5, 0.95, 0.99], 1000).alias("q"))
    return out.select("ServiceName", "n", F.col("q")[0].alias("p50_ns"), F.col("q")[1].alias("p95_ns"),
                      F.col("q")[2].alias("p99_ns"))


def format_display_values(spark: SparkSession, root: str) -> DataFrame:
    """Per-service table with display text: request count, error rate, mean latency, order revenue."""
    df = C.traces(spark, root)
    amount = F.when(all_of(eq("ServiceName", C.CHECKOUT_SERVICE), eq("SpanName", C.ORDER_SPAN)),
                    numeric_attr("SpanAttributes", "app.order.amount"))
    stats = df.groupBy("ServiceName").agg(
        F.count(F.lit(1)).alias("requests"),
        F.try_divide(F.count_if(C.is_failed_span()).cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("error_rate"),
        (F.avg("Duration") / F.lit(1e9)).alias("avg_latency_s"),
        F.sum(F.length(F.coalesce(F.col("SpanAttributes")["db.statement"], F.lit(""))).cast("double"))
        .alias("statement_bytes"),
        F.sum(amount).alias("order_revenue"))
    return stats.select(
        "*",
        format_value("requests", "number", mantissa=0, thousand_separated=True).alias("requests_text"),
        format_value("requests", "number", mantissa=1, average=True).alias("requests_short"),
        format_value("error_rate", "percent", mantissa=2).alias("error_rate_text"),
        format_value("avg_latency_s", "time", mantissa=1).alias("avg_latency_text"),
        format_value("statement_bytes", "byte", mantissa=1).alias("statement_bytes_text"),
        format_value("order_revenue", "currency", mantissa=2, thousand_separated=True,
                     currency_symbol="$").alias("order_revenue_text"),
    ).orderBy(F.desc("requests"), "ServiceName")
