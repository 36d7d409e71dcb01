"""Log message templates and latency anomaly flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.traces import distinct_spans

# Variable parts of log messages, masked in this order (most specific first): UUIDs,
# e-mail addresses, URLs, IPv4 addresses, hex ids of 8+ digits and letters, numbers.
# Each pattern has a literal its matches must contain; texts without it skip the regex.
MASKS = [
    (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", "<uuid>", "-"),
    (r"[\w.+-]+@[\w-]+(\.[\w-]+)+", "<email>", "@"),
    (r"[a-zA-Z][a-zA-Z0-9+.-]*://\S+", "<url>", "://"),
    (r"\b\d{1,3}(\.\d{1,3}){3}\b", "<ip>", "."),
    (r"\b(?=[0-9a-fA-F]*[a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{8,}\b", "<hex>", None),
    (r"\d+(\.\d+)?", "<num>", None),
]


def with_template(df: DataFrame, body: str = "Body", out: str = "template") -> DataFrame:
    """Add the message template of ``body``; each mask is its own projection, skipped by a literal test."""
    df = df.withColumn(out, F.col(body))
    t = F.col(out)
    for pattern, token, needle in MASKS:
        masked = F.regexp_replace(t, pattern, token)
        df = df.withColumn(out, masked if needle is None else F.when(t.contains(needle), masked).otherwise(t))
    return df.withColumn(out, F.trim(F.regexp_replace(t, r"\s+", " ")))


def log_templates(logs: DataFrame) -> DataFrame:
    """Log bodies grouped into templates per service: count, one example, first and last time."""
    df = with_template(logs.select("ServiceName", "Body", "Timestamp"))
    return df.groupBy("ServiceName", "template").agg(
        F.count(F.lit(1)).alias("count"), F.min("Body").alias("example"),
        F.min("Timestamp").alias("first_seen"), F.max("Timestamp").alias("last_seen"))


def latency_anomalies(traces: DataFrame, train_start: str, train_end: str, test_start: str, test_end: str,
                      min_train: int = 30, threshold: float = 3.0) -> DataFrame:
    """Flag test-period spans far slower than their operation's training-period latency.

    x = ln(1 + Duration/1e6). Per operation (ServiceName, SpanName) with at
    least ``min_train`` training spans the model is the mean and population
    standard deviation of x; test spans with z > ``threshold`` are returned.
    Copies of a span have the same time, so each period is filtered before they are removed.
    """
    def period(start: str, end: str) -> DataFrame:
        t = F.col("Timestamp")
        inside = traces.filter((t >= F.to_timestamp(F.lit(start))) & (t < F.to_timestamp(F.lit(end))))
        spans = distinct_spans(inside, "ServiceName", "SpanName", "Duration")
        return spans.withColumn("x", F.log1p(F.col("Duration") / F.lit(1e6)))

    train, test = period(train_start, train_end), period(test_start, test_end)
    model = train.groupBy("ServiceName", "SpanName").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mu"), F.stddev_pop("x").alias("sigma"))
    model = model.filter((F.col("n") >= min_train) & (F.col("sigma") > 0)).drop("n")
    scored = test.join(model, ["ServiceName", "SpanName"])
    scored = scored.withColumn("z", (F.col("x") - F.col("mu")) / F.col("sigma"))
    return scored.filter(F.col("z") > threshold).select("TraceId", "SpanId", "ServiceName", "SpanName", "Duration",
                                                       "z")
