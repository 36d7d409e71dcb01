"""Exact global ranks without funnelling rows through one task.

An unpartitioned ``row_number()`` window moves every row into a single task.
``global_rank`` instead range-partitions on the sort keys (Spark samples the
key distribution, so a hot key value is spread over neighbouring ranges),
sorts within partitions, tags each row with ``monotonically_increasing_id``
(partition index in the high bits, position within the partition in the low
33 bits) and checkpoints that. Per-partition row counts form a table with one
row per partition, whose prefix sums give each partition's first rank; that
table's size is bounded by the partition count, not the data, so it is
broadcast. The result is a dense 0-based ``seq`` over the whole input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.session import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: list[Column | str], seq_col: str = "seq",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position ``seq_col`` in the total order ``order`` (ascending keys).

    Rows equal in every order key get consecutive positions in an unspecified order.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranges = [num_partitions] if num_partitions else []  # else Spark joins small neighbouring ranges
    # Rows of equal keys differ in their arrival number, so a frequent key is split over several ranges.
    tagged = (df.withColumn("_arrival", F.monotonically_increasing_id())
              .repartitionByRange(*ranges, *cols, "_arrival")
              .sortWithinPartitions(*cols, "_arrival").drop("_arrival")
              .withColumn("_rank_id", F.monotonically_increasing_id()))
    tagged = materialize(tagged)
    part = F.shiftright(F.col("_rank_id"), 33)
    counts = tagged.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n"))
    offsets = counts.select(
        "_rank_part",
        (F.sum("_rank_n").over(Window.orderBy("_rank_part")) - F.col("_rank_n")).alias("_rank_offset"))
    joined = tagged.join(F.broadcast(offsets), part == F.col("_rank_part"))
    local = F.col("_rank_id").bitwiseAND(F.lit(_LOW_BITS))
    return joined.withColumn(seq_col, F.col("_rank_offset") + local).drop("_rank_id", "_rank_part",
                                                                          "_rank_offset")


def order_statistics(df: DataFrame, value: str, ranks: Callable[[int], list[int]]) -> list[int]:
    """Exact values at some positions (from 0) of the sorted non-null values of a long column.

    ``ranks`` gets the number of values and names the positions. The range of possible values
    is cut into up to 4096 equal parts, whose rows are counted; the part that holds a position
    is cut again, until it is one value wide. Nothing is sorted. No values give an empty list.
    """
    values = df.where(F.col(value).isNotNull()).select(F.col(value).alias("v"))
    lowest, highest, n = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not n:
        return []
    found = []
    for rank in ranks(n):
        low, width = lowest, highest - lowest + 1
        while width > 1:
            step = -(-width // 4096)
            part = F.floor((F.col("v").cast("decimal(20,0)") - low) / step).cast("int")
            counts = values.where(F.col("v").between(low, low + width - 1)).groupBy(part.alias("part")).count()
            for r in counts.orderBy("part").collect():
                if rank < r["count"]:
                    low, width = low + r["part"] * step, step
                    break
                rank -= r["count"]
        found.append(low)
    return found
