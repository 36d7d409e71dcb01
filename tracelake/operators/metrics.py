"""Metric maths: series keys, counter and histogram increases, bucket-merged quantiles.

A metric *series* is (MetricName, ServiceName, Attributes, ResourceAttributes),
with maps equal when they hold the same entries. Maps cannot be grouping or
partitioning keys in Spark, so the key uses their sorted entry arrays.

Increases need each point's predecessor in its series. ``with_earlier`` finds it day
by day, so a hot series isn't sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.scalars import floor_ns_to_timestamp
from tracelake.operators.slices import with_earlier

SERIES_KEY = ("MetricName", "ServiceName", "Attributes", "ResourceAttributes")
INF = float("inf")


def map_key(col: str) -> Column:
    """Sorted entries of a map: equal for maps with the same entries, usable as a key."""
    return F.array_sort(F.map_entries(F.col(col)))


def with_previous(df: DataFrame, order: list[str], carry: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column from the previous point of the same series.

    ``has_prev`` is false for a series' first point (and the ``prev_`` columns are NULL).
    """
    series = [F.col("MetricName"), F.col("ServiceName"), map_key("Attributes"), map_key("ResourceAttributes")]
    out = with_earlier(df, series, order[0], order, F.struct(*carry), "_previous")
    return out.select(*df.columns, F.col("_previous").isNotNull().alias("has_prev"),
                      *[F.col("_previous")[c].alias(f"{prefix}{c}") for c in carry])


def counter_delta(sums: DataFrame, per_second: bool = True) -> DataFrame:
    """Increase of cumulative counter points, allowing for resets.

    ``delta`` is NULL for a series' first point, ``v - prev`` when the value did
    not drop, and ``v`` after a drop (a restart). ``rate_per_s`` divides by the
    time since the previous point; it is NULL when that is 0.
    """
    df = with_previous(sums, ["TimestampNs", "Value"], ["Value", "TimestampNs"])
    v, pv = F.col("Value"), F.col("prev_Value")
    delta = F.when(F.col("has_prev"), F.when(v >= pv, v - pv).otherwise(v))
    df = df.withColumn("delta", delta)
    if per_second:
        dt = (F.col("TimestampNs") - F.col("prev_TimestampNs")).cast("double") / F.lit(1e9)
        df = df.withColumn("rate_per_s", F.when(F.col("delta").isNotNull() & (dt != 0), F.col("delta") / dt))
    return df.drop("prev_Value", "prev_TimestampNs", "has_prev")


def histogram_delta(hist: DataFrame) -> DataFrame:
    """Per-bucket increase of histogram points according to their temporality.

    Delta points (1) pass through. Cumulative points (2): the first of a series
    gets NULL deltas; a point whose bounds changed, or whose Count or any bucket
    dropped, is a reset and keeps its own values; otherwise element-wise differences.
    """
    df = with_previous(hist, ["TimestampNs", "Count"], ["BucketCounts", "Count", "Sum", "ExplicitBounds"])
    cur_b, prev_b = F.col("BucketCounts"), F.col("prev_BucketCounts")
    dropped = F.exists(F.zip_with(cur_b, prev_b, lambda a, b: a < b), lambda x: F.coalesce(x, F.lit(False)))
    reset = ((~F.col("ExplicitBounds").eqNullSafe(F.col("prev_ExplicitBounds")))
             | (F.size(cur_b) != F.size(prev_b)) | (F.col("Count") < F.col("prev_Count")) | dropped)
    is_delta = F.col("AggregationTemporality") == 1
    own = is_delta | (F.col("has_prev") & reset)
    diff = F.col("has_prev") & ~reset

    def pick(own_v, diff_v):
        return F.when(own, own_v).when(diff, diff_v)

    return (df.withColumn("delta_counts", pick(cur_b, F.zip_with(cur_b, prev_b, lambda a, b: a - b)))
            .withColumn("delta_count", pick(F.col("Count"), F.col("Count") - F.col("prev_Count")))
            .withColumn("delta_sum", pick(F.col("Sum"), F.col("Sum") - F.col("prev_Sum")))
            .drop("prev_BucketCounts", "prev_Count", "prev_Sum", "prev_ExplicitBounds", "has_prev"))


def summary_delta(summ: DataFrame) -> DataFrame:
    """Count and Sum increases of cumulative summary points; first points contribute nothing."""
    df = with_previous(summ, ["TimestampNs", "Count"], ["Count", "Sum"])
    reset = (F.col("Count") < F.col("prev_Count")) | (F.col("Sum") < F.col("prev_Sum"))
    df = df.filter(F.col("has_prev"))
    return (df.withColumn("delta_count", F.when(reset, F.col("Count")).otherwise(F.col("Count") - F.col("prev_Count")))
            .withColumn("delta_sum", F.when(reset, F.col("Sum")).otherwise(F.col("Sum") - F.col("prev_Sum")))
            .drop("prev_Count", "prev_Sum", "has_prev"))


def merged_bucket_quantile(buckets: Column, total: Column, q: float) -> Column:
    """Quantile from merged buckets ``array<struct<bound, cnt, cum>>`` sorted by bound (``cum`` = running count).

    target = q*N; the first bucket whose running count reaches it is i. For the
    +infinity bucket the answer is the largest finite bound; otherwise linear
    interpolation from the previous bound (0 for the first bucket). Lambdas see
    only their own element and the already computed total.
    """
    b = buckets
    target = F.lit(float(q)) * total
    idx = F.array_position(F.transform(b, lambda x: x["cum"] >= target), True).cast("int")
    cur = F.element_at(b, F.greatest(idx, F.lit(1)))
    before = F.element_at(b, F.greatest(idx - 1, F.lit(1)))
    lower = F.when(idx <= 1, F.lit(0.0)).otherwise(before["bound"])
    below = F.when(idx <= 1, F.lit(0).cast("long")).otherwise(before["cum"])
    finite_max = F.array_max(F.transform(F.filter(b, lambda x: x["bound"] < F.lit(INF)), lambda x: x["bound"]))
    interp = lower + (cur["bound"] - lower) * (target - below) / cur["cnt"]
    value = F.when(cur["bound"] == F.lit(INF), finite_max).otherwise(interp)
    return F.when(total > 0, value)


def bucket_quantiles(points: DataFrame, buckets: Column, group: list[Column], levels: dict[str, float],
                     count_col: Column, sum_col: Column) -> DataFrame:
    """Merge bucket counts by bound per group and compute quantiles, count and mean.

    ``buckets`` is an array<struct<bound, cnt>> per point. Counts are first summed
    per (group, bound) - a normal partial aggregation - and running counts come
    from a window over that small table, so the per-group list that is collected
    has one entry per distinct bound, never one per point.
    """
    gnames = [f"_g{i}" for i in range(len(group))]
    exploded = points.select(*[g.alias(n) for g, n in zip(group, gnames)],
                             F.posexplode(buckets).alias("_pos", "_b"),
                             count_col.alias("_count"), sum_col.alias("_sum"))
    per_bound = exploded.groupBy(*gnames, F.col("_b")["bound"].alias("bound")).agg(
        F.sum(F.col("_b")["cnt"]).alias("cnt"),
        F.sum(F.when(F.col("_pos") == 0, F.col("_count"))).alias("_count"),
        F.sum(F.when(F.col("_pos") == 0, F.col("_sum"))).alias("_sum"))
    running = Window.partitionBy(*gnames).orderBy("bound").rowsBetween(Window.unboundedPreceding,
                                                                        Window.currentRow)
    per_bound = per_bound.withColumn("cum", F.sum("cnt").over(running))
    merged = per_bound.groupBy(*gnames).agg(
        F.array_sort(F.collect_list(F.struct("bound", "cnt", "cum"))).alias("_buckets"),
        F.max("cum").alias("_n"), F.sum("_count").alias("count"), F.sum("_sum").alias("_total_sum"))
    return merged.select(*gnames, "count",
                         F.when(F.col("count") > 0, F.col("_total_sum") / F.col("count")).alias("mean"),
                         *[merged_bucket_quantile(F.col("_buckets"), F.col("_n"), q).alias(name)
                           for name, q in levels.items()])


def hour_of_ns(col: str = "TimestampNs") -> Column:
    return floor_ns_to_timestamp(col, "1 hour")


def metric_series(df: DataFrame, name: str, agg: str = "avg", shape: str = "timeseries", every="1 hour",
                  group_by=(), level: float | None = None, delta: bool = False, per_second: bool = False,
                  alias: str = "value") -> DataFrame:
    """One gauge or sum metric as a KPI, time series or table of ``agg`` over ``Value``.

    NaN points are skipped like NULLs. With ``delta`` a cumulative sum is first
    turned into increases (``counter_delta``) and ``agg`` applies to them, or to
    per-second rates with ``per_second``.
    """
    from tracelake.operators.charts import Series, kpi, table, timeseries

    data = df.filter(F.col("MetricName") == name)
    field = "Value"
    if delta:
        # Points of delta temporality are increases already; their length is unknown, so they have no rate.
        increases = data.filter("AggregationTemporality = 1").withColumn("delta", F.col("Value"))
        data = counter_delta(data.filter("AggregationTemporality = 2"), per_second=per_second).unionByName(
            increases, allowMissingColumns=True)
        field = "rate_per_s" if per_second else "delta"
    s = Series(agg, field if agg != "count" else None, level=level, alias=alias, skip_nan=agg != "count",
               time_col="TimeUnix")
    if shape == "kpi":
        return kpi(data, s)
    if shape == "table":
        return table(data, s, group_by=list(group_by))
    return timeseries(data, s, every=every, group_by=list(group_by), time_col="TimeUnix")


def _bucket_series(points: DataFrame, buckets: Column, count_col: Column, sum_col: Column, every, group_by,
                   levels: dict[str, float]) -> DataFrame:
    keys = [floor_ns_to_timestamp("TimestampNs", every)] + [F.col(g) for g in group_by]
    out = bucket_quantiles(points, buckets, keys, levels, count_col, sum_col)
    return out.select(F.col("_g0").alias("bucket_start"), *[F.col(f"_g{i + 1}").alias(g) for i, g in enumerate(group_by)],
                      "count", "mean", *levels)


def histogram_series(hist: DataFrame, name: str, every="1 hour", group_by=("ServiceName",),
                     levels: dict[str, float] | None = None) -> DataFrame:
    """Count, mean and quantiles of one explicit-bucket histogram metric from merged bucket increases."""
    d = histogram_delta(hist.filter(F.col("MetricName") == name)).filter(F.col("delta_counts").isNotNull())
    nb = F.size("ExplicitBounds")
    buckets = F.transform("delta_counts", lambda c, j: F.struct(
        F.when(j < nb, F.col("ExplicitBounds")[j]).otherwise(F.lit(INF)).alias("bound"), c.alias("cnt")))
    total = F.aggregate("delta_counts", F.lit(0).cast("long"), lambda a, x: a + x)
    return _bucket_series(d, buckets, total, F.col("delta_sum"), every, list(group_by),
                          levels or {"p50": 0.5, "p95": 0.95, "p99": 0.99})


def exp_histogram_series(eh: DataFrame, name: str | None = None, every="1 hour", group_by=("ServiceName",),
                         levels: dict[str, float] | None = None) -> DataFrame:
    """Count, mean and quantiles of exponential histograms via explicit bounds base^(offset+i+1)."""
    if name is not None:
        eh = eh.filter(F.col("MetricName") == name)
    scale_factor = F.pow(F.lit(2.0), -F.col("Scale").cast("double"))
    positive = F.transform("PositiveBucketCounts", lambda c, i: F.struct(
        F.pow(F.lit(2.0), (F.col("PositiveOffset") + i + 1).cast("double") * scale_factor).alias("bound"),
        c.alias("cnt")))
    buckets = F.concat(F.array(F.struct(F.lit(0.0).alias("bound"), F.col("ZeroCount").alias("cnt"))), positive)
    return _bucket_series(eh, buckets, F.col("Count"), F.col("Sum"), every, list(group_by),
                          levels or {"p50": 0.5, "p95": 0.95})


def summary_series(summ: DataFrame, name: str | None = None, every="1 hour",
                   group_by=("ServiceName", "MetricName")) -> DataFrame:
    """Count, sum and mean of a cumulative summary metric per bucket from its increases."""
    if name is not None:
        summ = summ.filter(F.col("MetricName") == name)
    d = summary_delta(summ)
    out = d.groupBy(floor_ns_to_timestamp("TimestampNs", every).alias("bucket_start"), *group_by).agg(
        F.sum("delta_count").cast("long").alias("count"), F.sum("delta_sum").alias("sum"))
    return out.withColumn("mean", F.when(F.col("count") != 0, F.col("sum") / F.col("count")))
