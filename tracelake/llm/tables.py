"""Small helpers shared by the corpus operators: shared intermediate tables and row neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.session import run_dir


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint location and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and gives
    Catalyst the exact size of the table when it picks a join. ``options`` go to the writer.
    """
    path = run_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside send at most ``rows`` rows at once to Python, to bound the memory of wide rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def with_next(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``order`` of the following row, null for the last one.

    Rows are range-partitioned, so each task orders its own range; only the first
    row of each range (one per partition) is ordered globally.
    """
    placed = stored(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    key = F.struct(*order)
    firsts = placed.groupBy("range").agg(F.min(key).alias("first"))
    following = firsts.select("range", F.lead("first").over(Window.orderBy("range")).alias("following"))
    inside = F.lead(key).over(Window.partitionBy("range").orderBy(*order))
    return (placed.withColumn("next", inside).join(F.broadcast(following), "range")
            .withColumn("next", F.coalesce("next", "following")).drop("range", "following"))
