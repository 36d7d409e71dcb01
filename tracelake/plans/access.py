"""Edge-proxy (access log) dashboard and reports.

Access-log records live in the log table under the proxy's service name, with
every JSON key of the line as a text attribute: ``status``, ``remote_addr``,
``request``, ``upstream_response_time`` and so on. A request is an error when
its status text starts with 4 or 5. Upstream time is numeric only when its
whole text is a decimal number ('-', '' and lists such as '0.1, 0.2' are
skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.filters import negate
from tracelake.functions.scalars import is_http_error, numeric_attr, request_path, utc_date
from tracelake.operators.charts import Series, kpi, table, timeseries, to_long, top_k, union_all
from tracelake.operators.sketches import distinct_sketch_estimate, heavy_hitters
from tracelake.plans import common as C


def _err():
    return is_http_error(C.status_col())


def _upstream():
    return numeric_attr("LogAttributes", "upstream_response_time")


def access_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Requests, 4xx/5xx errors, mean upstream time (s) and distinct clients, in one scan."""
    return kpi(C.proxy_logs(spark, root),
               Series("count", alias="total_requests"),
               Series("count", where=_err(), alias="error_requests"),
               Series("avg", _upstream(), alias="avg_upstream_s"),
               Series("count_distinct", F.col("LogAttributes")["remote_addr"], alias="unique_client_ips"))


def access_requests_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests, errors and mean upstream time."""
    return timeseries(C.proxy_logs(spark, root),
                      Series("count", alias="requests"),
                      Series("count", where=_err(), alias="errors"),
                      Series("avg", _upstream(), alias="avg_upstream_s"),
                      every=C.HOUR)


def access_status_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Hourly requests per status text (NULL group for lines without a status)."""
    df = C.proxy_logs(spark, root).withColumn("status", C.status_col())
    return timeseries(df, Series("count", alias="requests"), every=C.HOUR, group_by=["status"])


def access_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Requests per status over the whole range, largest first."""
    df = C.proxy_logs(spark, root).withColumn("status", C.status_col())
    return table(df, Series("count", alias="requests"), group_by=["status"])


def attribute_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the proxy logs' ``status`` attribute (NULL when absent)."""
    from tracelake.operators.discovery import attribute_distribution as dist
    return dist(C.proxy_logs(spark, root), "LogAttributes", "status")


def access_log_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """All nine access-log tiles as long rows."""
    return union_all([
        to_long(access_kpis(spark, root), "access_kpis",
                ["total_requests", "error_requests", "avg_upstream_s", "unique_client_ips"]),
        to_long(access_requests_over_time(spark, root), "access_requests_over_time",
                ["requests", "errors", "avg_upstream_s"], bucket="bucket_start"),
        to_long(access_status_over_time(spark, root), "access_status_over_time", ["requests"],
                bucket="bucket_start", group="status"),
        to_long(access_status_breakdown(spark, root), "access_status_breakdown", ["requests"], group="status"),
    ])


def top_request_paths(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested paths (query string cut), with their error counts."""
    df = C.proxy_logs(spark, root).withColumn("path", request_path(F.col("LogAttributes")["request"]))
    df = df.filter(F.col("path").isNotNull())
    out = top_k(df, ["path"], Series("count", alias="requests"), 10, Series("count", where=_err(), alias="errors"),
                rank_col="rank")
    return out.select(F.col("rank").cast("int"), "path", "requests", "errors")


def top_client_ips(spark: SparkSession, root: str) -> DataFrame:
    """The ten client addresses with most requests, with their 4xx/5xx counts."""
    df = C.proxy_logs(spark, root).withColumn("remote_addr", F.col("LogAttributes")["remote_addr"])
    df = df.filter(F.col("remote_addr").isNotNull())
    out = top_k(df, ["remote_addr"], Series("count", alias="requests"), 10,
                Series("count", where=_err(), alias="error_requests"), rank_col="rank")
    return out.select(F.col("rank").cast("int"), "remote_addr", "requests", "error_requests")


def negated_filter_search(spark: SparkSession, root: str) -> DataFrame:
    """Per service, logs NOT carrying a 2xx status (rows without status pass), and all logs."""
    df = C.logs(spark, root)
    passing = negate(C.status_col().startswith("2"))
    out = df.groupBy("ServiceName").agg(F.count_if(passing).alias("matched"), F.count(F.lit(1)).alias("total"))
    return out.filter(F.col("matched") > 0)


def approx_unique_clients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients per UTC day from mergeable HLL sketches (exact for small days).

    Each task builds one sketch per day; only sketches are shuffled, never the
    addresses. With lgK=14 the relative standard error is about 0.8%.
    """
    df = C.proxy_logs(spark, root).select(utc_date("Timestamp").alias("day"),
                                          F.col("LogAttributes")["remote_addr"].alias("addr"))
    return df.groupBy("day").agg(distinct_sketch_estimate("addr").alias("approx_clients"),
                                 F.count(F.lit(1)).alias("requests"))


def approx_top_paths(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter paths with at least 1% of requests, from mergeable frequent-item summaries."""
    df = C.proxy_logs(spark, root).select(request_path(F.col("LogAttributes")["request"]).alias("path"))
    df = df.filter(F.col("path").isNotNull())
    return heavy_hitters(df, "path", share=0.01, floor=0.005).withColumnRenamed("approx_count", "approx_requests")
