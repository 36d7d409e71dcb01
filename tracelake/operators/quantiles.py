"""Exact quantiles that stay distributed for groups of any size.

Spark's exact ``percentile`` aggregate gathers every distinct value of a group
into one task. Here all groups take the same two steps instead:

1. Count the rows of every (group, bin), where a bin is a narrow range of values.
   The running count over a group's bins tells which bins hold the order
   statistics that its quantiles need.
2. Only values in those bins are counted one by one and ranked, each bin on its own.

The number of bins is fixed, so no task holds more than a group's bins or the
distinct values of one bin. Equal values collapse before they are shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_E = 256  # a bin's upper end is 0.4% above its lower end
OFFSET = 200_000  # above 745 * BINS_PER_E, the logarithm of the smallest double in bins


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on group keys where NULL equals NULL (a NULL group is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_bin(v: Column) -> Column:
    """Number of the bin of a double; never falls as the value rises, with NaN last as in Spark's order."""
    size = F.floor(F.least(F.log(F.abs(v)), F.lit(800.0)) * BINS_PER_E).cast("long") + OFFSET
    return F.when(F.isnan(v), 10 * OFFSET).when(v == 0, 0).when(v > 0, size).otherwise(-size)


def exact_quantiles(df: DataFrame, keys: list[str], value: str | Column, levels: dict[str, float]) -> DataFrame:
    """One row per group holding a non-NULL value, with a column per level.

    Interpolates linearly at ``q * (n - 1)``, as ``percentile`` does. Without
    ``keys`` there is always one row, of NULLs if there are no values.
    """
    v = F.col(value) if isinstance(value, str) else value
    data = df.select(*keys, v.cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    data = data.withColumn("_bin", value_bin(F.col("_v")))

    group = Window.partitionBy(*keys)
    bins = data.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))
    bins = bins.select(*keys, "_bin", (F.sum("_n").over(group.orderBy("_bin")) - F.col("_n")).alias("_before"), "_n",
                       F.sum("_n").over(group).alias("_total"))

    def ends(q: float) -> tuple[Column, Column, Column]:
        at = F.lit(float(q)) * (F.col("_total") - 1)
        return at, F.floor(at), F.ceil(at)

    def holds(position: Column) -> Column:
        return (F.col("_before") <= position) & (position < F.col("_before") + F.col("_n"))

    wanted = reduce(or_, [holds(p) for q in levels.values() for p in ends(q)[1:]])
    inside = null_safe_join(data, bins.filter(wanted).drop("_n"), [*keys, "_bin"], "inner")
    values = inside.groupBy(*keys, "_bin", "_v", "_before", "_total").agg(F.count(F.lit(1)).alias("_n"))
    in_bin = Window.partitionBy(*keys, "_bin").orderBy("_v")
    values = values.withColumn("_before", F.col("_before") + F.sum("_n").over(in_bin) - F.col("_n")).filter(wanted)

    def quantile(name: str, q: float) -> Column:
        at, low, high = ends(q)
        low_value, high_value = (F.max(F.when(holds(p), F.col("_v"))) for p in (low, high))
        share = F.max(at - low)
        return F.when(low_value == high_value, low_value).otherwise(
            low_value * (1 - share) + high_value * share).alias(name)

    return values.groupBy(*keys).agg(*[quantile(name, q) for name, q in levels.items()])
