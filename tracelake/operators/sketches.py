"""Mergeable sketches for very large groups: distinct counts, heavy hitters, quantiles.

* ``distinct_sketch_estimate`` – HyperLogLog (``hll_sketch_agg``): tasks build
  sketches, only sketches cross the shuffle. Small sets are counted exactly
  (the sketch keeps a coupon list until it fills).
* ``heavy_hitters`` – Spark's frequent-items sketch (``approx_top_k``), sized for
  the wanted error.
* ``approx_quantiles`` – Spark's Greenwald-Khanna ``percentile_approx``; the
  reported value is an input value with rank error at most ``n / accuracy``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_sketch_estimate(col, lg_k: int = 14) -> Column:
    """Approximate distinct count of ``col`` (NULLs ignored) from an HLL sketch with 2^lg_k buckets."""
    c = F.col(col) if isinstance(col, str) else col
    # The sketch leaves out empty text, hence the prefix.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k))


def approx_quantiles(col, levels, accuracy: int = 1000) -> Column:
    """Array of approximate quantiles; rank error at most n / accuracy."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile_approx(c, list(levels), accuracy)


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, floor: float = 0.005) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, none below ``floor``.

    Counts are within ``(share - floor) / 2`` of N of the exact count. Output:
    ``item`` (named like ``column``), ``approx_count``, ``share``.
    """
    if not 0 < floor < share:
        raise ValueError("need 0 < floor < share")
    error = (share - floor) / 2
    tracked = math.ceil(3.5 / error)  # the sketch's error is at most 3.5 / tracked of N
    items = df.select(F.col(column).cast("string").alias("item")).filter(F.col("item").isNotNull())
    top = items.agg(F.expr(f"approx_top_k(item, {math.ceil(1 / floor)}, {tracked})").alias("top"),
                    F.count(F.lit(1)).alias("n"))
    found = top.select("n", F.inline("top").alias("item", "approx_count"))
    return (found.filter(F.col("approx_count") >= (share - error) * F.col("n"))
            .select(F.col("item").alias(column), "approx_count", (F.col("approx_count") / F.col("n")).alias("share")))
