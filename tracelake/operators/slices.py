"""What the rows before each row hold, within groups of any size.

A window over a group puts all its rows into one task. Here a group is cut into
slices of time. Each slice is ordered on its own, and what it needs to know about
the rows before it comes from one summary row per earlier slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_NS = 3_600_000_000_000


def with_earlier(df: DataFrame, group: list[Column], time_ns: str, order: list[str], value: Column, name: str,
                 largest: bool = False, slice_ns: int = 24 * HOUR_NS) -> DataFrame:
    """Add ``name``: the last ``value`` before each row, or with ``largest`` the greatest one. Null values are passed over.

    Rows are taken per ``group`` in the order of ``order``, which starts with ``time_ns``
    (epoch nanoseconds); a null group is a group too. Rows with no value before them get null.
    A task holds one group's rows of ``slice_ns`` at most.
    """
    # Structs are equal if all their fields are, nulls included.
    sliced = df.withColumn("_group", F.struct(*[g.alias(f"k{i}") for i, g in enumerate(group)])).withColumn(
        "_slice", F.floor(F.col(time_ns).cast("decimal(20,0)") / slice_ns)).withColumn("_value", value)
    place = F.struct(*order, "_value")
    summary = sliced.groupBy("_group", "_slice").agg(
        (F.max("_value") if largest else F.max_by("_value", F.when(F.col("_value").isNotNull(), place))).alias("_value"))

    def before(window) -> Column:
        latest = F.max("_value") if largest else F.last("_value", ignorenulls=True)
        return latest.over(window.rowsBetween(Window.unboundedPreceding, -1))

    carried = summary.select("_group", "_slice", before(Window.partitionBy("_group").orderBy("_slice")).alias("_carried"))
    inside = before(Window.partitionBy("_group", "_slice").orderBy(*order, "_value"))
    found = F.greatest(inside, "_carried") if largest else F.coalesce(inside, "_carried")
    return sliced.join(carried, ["_group", "_slice"]).withColumn(name, found).drop("_group", "_slice", "_value", "_carried")
