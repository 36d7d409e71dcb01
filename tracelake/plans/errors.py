"""Error report: error logs and failed spans in total, over time, by service, and recent ones.

An error log has SeverityText 'error' in any letter case (no trimming); a
failed span has StatusCode STATUS_CODE_ERROR. Repeats are counted as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import phrase
from tracelake.functions.scalars import floor_time
from tracelake.operators.charts import Series, combine_one_row, kpi, rank_top, timeseries, to_long, union_all
from tracelake.plans import common as C


def error_totals(spark: SparkSession, root: str) -> DataFrame:
    """Error logs and failed spans over the whole range (one row)."""
    logs = kpi(C.logs(spark, root).filter(C.is_error_log()), Series("count", alias="error_logs"))
    spans = kpi(C.traces(spark, root).filter(C.is_failed_span()), Series("count", alias="failed_spans"))
    return combine_one_row(logs, spans)


def errors_over_time_by_service(spark: SparkSession, root: str) -> DataFrame:
    """Hourly errors per service and signal ('logs' or 'traces')."""
    logs = C.logs(spark, root).filter(C.is_error_log()).select("Timestamp", "ServiceName",
                                                                F.lit("logs").alias("signal"))
    spans = C.traces(spark, root).filter(C.is_failed_span()).select("Timestamp", "ServiceName",
                                                                     F.lit("traces").alias("signal"))
    return timeseries(logs.unionByName(spans), Series("count", alias="errors"), every=C.HOUR,
                      group_by=["ServiceName", "signal"])


def recent_error_logs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k newest error logs (ties by service, then body), ranked from 1."""
    df = C.logs(spark, root).filter(C.is_error_log()).select(
        "Timestamp", "TimestampNs", "ServiceName", "SeverityText", "Body", "TraceId")
    out = rank_top(df, [F.desc("TimestampNs"), F.asc("ServiceName"), F.asc("Body")], k)
    return out.select(F.col("rank").cast("int"), "Timestamp", "TimestampNs", "ServiceName", "SeverityText", "Body",
                      "TraceId")


def error_report(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The error report: ``tiles`` (long rows) and ``recent_error_logs`` as a second output."""
    over_time = errors_over_time_by_service(spark, root)
    tiles = union_all([
        to_long(error_totals(spark, root), "error_totals", ["error_logs", "failed_spans"]),
        to_long(over_time, "errors_over_time_by_service", ["errors"], bucket="bucket_start", group="ServiceName",
                series_col=F.concat(F.lit("errors:"), F.col("signal"))),
    ])
    return {"tiles": tiles, "recent_error_logs": recent_error_logs(spark, root)}


def error_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Error report tiles as long rows; the session's view ``recent_error_logs`` holds the recent error logs."""
    report = error_report(spark, root)
    report["recent_error_logs"].createOrReplaceTempView("recent_error_logs")
    return report["tiles"]


def error_spike_alerts(spark: SparkSession, root: str, threshold: int = 5, every: str = "5 minutes") -> DataFrame:
    """Services whose error logs within one 5-minute window reach ``threshold``, with the smallest body."""
    df = C.logs(spark, root).filter(C.is_error_log())
    out = df.groupBy(floor_time("Timestamp", every).alias("window_start"), "ServiceName").agg(
        F.count(F.lit(1)).alias("errors"), F.min("Body").alias("first_body"))
    return out.filter(F.col("errors") >= threshold)


def search_logs(spark: SparkSession, root: str, text: str = "connection refused", k: int = 200) -> DataFrame:
    """Newest k logs whose body contains ``text`` (case-sensitive), ranked from 1."""
    df = C.logs(spark, root).filter(phrase("Body", text)).select(
        "Timestamp", "TimestampNs", "ServiceName", "SeverityText", "Body", "TraceId")
    out = rank_top(df, [F.desc("TimestampNs"), F.asc("ServiceName"), F.asc("Body")], k)
    return out.select(F.col("rank").cast("int"), "Timestamp", "ServiceName", "SeverityText", "Body", "TraceId")


def exception_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exception events per service and exception type: events, span rows carrying them, last seen.

    Each span row is reduced in place with higher-order functions to one entry
    per distinct exception type it carries, so no row id or extra shuffle is
    needed; then one aggregation by (service, type).
    """
    df = C.traces(spark, root).select("ServiceName", F.filter("Events", lambda e: e["Name"] == "exception")
                                      .alias("ex"))
    df = df.filter(F.size("ex") > 0)
    types = F.array_distinct(F.transform("ex", lambda e: e["Attributes"]["exception.type"]))
    per_type = F.transform(types, lambda t: F.struct(
        t.alias("exception_type"),
        F.size(F.filter("ex", lambda e: e["Attributes"]["exception.type"].eqNullSafe(t))).alias("n"),
        F.array_max(F.transform(F.filter("ex", lambda e: e["Attributes"]["exception.type"].eqNullSafe(t)),
                                lambda e: e["Timestamp"])).alias("ts")))
    rows = df.select("ServiceName", F.inline(per_type))
    return rows.groupBy("ServiceName", "exception_type").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("spans"), F.max("ts").alias("last_seen"))
