"""Questions that go beyond one chart: slow orders, visits, error budgets, unusual log volume, long-term rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.functions.scalars import floor_time, utc_date
from tracelake.operators.metrics import map_key
from tracelake.operators.traces import distinct_spans
from tracelake.plans import common as C
from tracelake.session import run_dir
from tracelake.tables import read_table

SLOW_ORDER_NS = 300_000_000
LATENCY_BOUNDS_MS = (1, 5, 10, 25, 50, 100, 250, 500, 1000, 2500)
VISIT_GAP_SECONDS = 1800
ERROR_BUDGET = 0.01
WEEK_HOURS = 168


def _utc(text: str) -> Column:
    return F.timestamp_seconds(F.unix_timestamp(F.to_timestamp(F.lit(f"{text}T00:00:00Z"))))


def slow_order_events(spark: SparkSession, root: str) -> DataFrame:
    """All spans and logs of every trace that holds a slow checkout order, in order of time."""
    traces, logs = C.traces(spark, root), C.logs(spark, root)
    slow = traces.filter((F.col("ServiceName") == C.CHECKOUT_SERVICE) & (F.col("SpanName") == C.ORDER_SPAN)
                         & (F.col("Duration") > SLOW_ORDER_NS) & (F.col("TraceId") != "")).select("TraceId").distinct()
    spans = distinct_spans(traces.join(slow, "TraceId", "left_semi"), "TimestampNs", "ServiceName", "SpanName",
                           "StatusCode", "Duration")
    spans = spans.select("TraceId", F.col("TimestampNs").alias("ts_ns"), F.lit("span").alias("signal"), "SpanId",
                         "ServiceName", F.col("SpanName").alias("text"), F.col("StatusCode").alias("status"),
                         F.col("Duration").alias("duration_ns"))
    records = logs.join(slow, "TraceId", "left_semi").select(
        "TraceId", F.col("TimestampNs").alias("ts_ns"), F.lit("log").alias("signal"), "SpanId", "ServiceName",
        F.col("Body").alias("text"), F.col("SeverityText").alias("status"), F.lit(None).cast("long").alias("duration_ns"))
    return spans.unionByName(records).orderBy("TraceId", "ts_ns")


def service_latency_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Spans per service, hour and latency bucket; the last bucket has no upper bound."""
    bucket, upper = F.lit(len(LATENCY_BOUNDS_MS)), F.lit(None).cast("double")
    for i, ms in reversed(list(enumerate(LATENCY_BOUNDS_MS))):
        bucket = F.when(F.col("Duration") <= ms * 1_000_000, i).otherwise(bucket)
        upper = F.when(F.col("latency_bucket") == i, float(ms)).otherwise(upper)
    counted = C.traces(spark, root).groupBy(
        floor_time("Timestamp", C.HOUR).alias("bucket_start"), "ServiceName",
        bucket.cast("int").alias("latency_bucket")).agg(F.count(F.lit(1)).alias("spans"))
    return counted.select("bucket_start", "ServiceName", "latency_bucket", upper.alias("upper_ms"), "spans")


def error_budget_burn(spark: SparkSession, root: str) -> DataFrame:
    """Share of the week's error budget that each service has used up by the end of every hour."""
    t = F.col("Timestamp")
    week = C.traces(spark, root).filter((t >= _utc("2026-03-02")) & (t < _utc("2026-03-09")))
    hours = week.groupBy("ServiceName", floor_time(t, C.HOUR).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("spans"), F.count_if(C.is_failed_span()).alias("failed"))
    service = Window.partitionBy("ServiceName")
    used = F.sum("failed").over(service.orderBy("bucket_start")) / (F.sum("spans").over(service) * ERROR_BUDGET)
    return hours.select("ServiceName", "bucket_start", "spans", "failed",
                        (F.col("failed") / F.col("spans")).alias("error_ratio"), used.alias("budget_used"))


def log_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Compare every service's hourly log count of the last week with the same hours of the four weeks before.

    Counts per service and hour of the week are so few that one service's fit into
    a single map, which also supplies the hours without any log.
    """
    first, weeks = _utc("2026-02-02"), 4
    hour = F.floor((F.unix_micros("Timestamp") - F.unix_micros(first)) / F.lit(3_600_000_000)).cast("int")
    hours = (read_table(spark, root, "log_history").filter((F.col("Timestamp") >= first) & (F.col("Timestamp") < _utc("2026-03-09")))
             .groupBy("ServiceName", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    training = F.col("hour") < weeks * WEEK_HOURS
    slots = hours.groupBy("ServiceName", (F.col("hour") % WEEK_HOURS).alias("slot")).agg(
        F.sum(F.when(training, F.col("n")).otherwise(0)).alias("total"),
        F.sum(F.when(training, F.col("n") * F.col("n")).otherwise(0)).alias("squares"),
        F.sum(F.when(~training, F.col("n")).otherwise(0)).alias("logs"))
    services = slots.groupBy("ServiceName").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", F.struct("total", "squares", "logs")))).alias("known"))
    every = services.select("ServiceName", "known", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("slot"))
    total, squares, logs = (F.coalesce(F.col("known")[F.col("slot")][c], F.lit(0)) for c in ("total", "squares", "logs"))
    scored = every.select("ServiceName", F.timestamp_seconds(F.unix_seconds(_utc("2026-03-02")) + F.col("slot") * 3600)
                          .alias("hour_start"), logs.alias("logs"), (total / weeks).alias("expected"),
                          (F.sqrt(weeks * squares - total * total) / weeks).alias("deviation"))
    scored = scored.withColumn("spread", F.greatest("deviation", F.sqrt("expected"), F.lit(1.0)))
    scored = scored.withColumn("score", (F.col("logs") - F.col("expected")) / F.col("spread"))
    rounded = F.round("score", 6)
    return scored.select("ServiceName", "hour_start", "logs", "expected", "spread", "score",
                         F.when(rounded > 3, "high").when(rounded < -3, "low").otherwise("normal").alias("flag"))


def visitor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client address and browser; a pause of more than half an hour begins a new one.

    Requests within one half-hour slot always belong together. They are summed up
    first, so that a crawler's millions of requests become 48 rows a day.
    """
    attributes, us = F.col("LogAttributes"), F.unix_micros("Timestamp")
    slots = C.proxy_logs(spark, root).groupBy(
        attributes["remote_addr"].alias("remote_addr"), attributes["http_user_agent"].alias("http_user_agent"),
        F.floor(us / F.lit(VISIT_GAP_SECONDS * 1_000_000)).alias("slot")).agg(
        F.min("Timestamp").alias("first"), F.max("Timestamp").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.count_if(C.status_col().rlike("^[45]")).alias("error_requests"))
    visitor = ["remote_addr", "http_user_agent"]
    in_time = Window.partitionBy(*visitor).orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    slots = slots.withColumn("begins", (F.coalesce(pause, F.lit(0)) > VISIT_GAP_SECONDS * 1_000_000).cast("int"))
    slots = slots.withColumn("visit", F.sum("begins").over(in_time))
    return slots.groupBy(*visitor, "visit").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
        F.sum("error_requests").alias("error_requests")).drop("visit")


def hourly_rollup(points: DataFrame, metric_type: str) -> DataFrame:
    """Count, range, sum and last value of every metric series per hour; NaN values don't count."""
    if "AggregationTemporality" not in points.columns:
        points = points.withColumn("AggregationTemporality", F.lit(None).cast("int"))
    value = F.when(~F.isnan("Value"), F.col("Value"))
    grouped = points.groupBy(
        "MetricName", "ServiceName", "AggregationTemporality", map_key("Attributes").alias("a"),
        map_key("ResourceAttributes").alias("r"), floor_time("TimeUnix", C.HOUR).alias("bucket_start")).agg(
        F.count(value).alias("points"), F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.sum(value).alias("sum_value"),
        F.max(F.when(value.isNotNull(), F.struct("TimestampNs", "Value")))["Value"].alias("last_value"),
        F.min("MetricUnit").alias("MetricUnit"))
    return grouped.select(
        F.lit(metric_type).alias("metric_type"), "MetricName", "ServiceName", "AggregationTemporality",
        F.map_from_entries("a").alias("Attributes"), F.map_from_entries("r").alias("ResourceAttributes"), "bucket_start",
        "points", "min_value", "max_value", "sum_value", "last_value", "MetricUnit")


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Write a rollup by date and hour; hours that the table already has are replaced, others stay."""
    rows = rollup.withColumns({"date": utc_date("bucket_start"),
                               "hour": F.pmod(F.floor(F.unix_seconds("bucket_start") / 3600), F.lit(24)).cast("int")})
    (rows.hint("rebalance", "date", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "hour").parquet(path))


def rollup_metrics_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Downsample gauges and counters to an hourly table; returns the table."""
    gauges = hourly_rollup(C.gauges(spark, root), "gauge")
    rollup = gauges.unionByName(hourly_rollup(read_table(spark, root, "otel_metrics_sum"), "sum"))
    path = f"{run_dir(spark, 'rollup')}/metrics_hourly"
    write_rollup(rollup, path)
    return spark.read.schema(rollup.schema).parquet(path).select(*rollup.columns)
