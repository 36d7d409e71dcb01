"""Streaming sources and exactly-once sinks.

* ``stream_table`` reads a Parquet table as a file stream in stored order.
* ``start_file_sink`` appends a stream to a Parquet folder; Spark's file sink
  keeps a commit log next to the data, so every micro-batch lands exactly once
  across failures and restarts from the checkpoint.
* ``start_versioned_sink`` stores the changed rows of an aggregating stream
  (update mode) in one folder per micro-batch id, overwriting that folder if a
  batch is re-run; ``read_latest`` keeps the newest version of each key.
* ``start_table_sinks`` feeds several tables from one parse of the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracelake.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                    available_now: bool = True, interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with a checkpoint (exactly-once file sink)."""
    writer = (df.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, interval).start()


def start_versioned_sink(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Write each micro-batch's updated rows of an aggregating stream to ``path/batch_id=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def start_table_sinks(stream: DataFrame, parse: Callable[[DataFrame], DataFrame],
                      tables: Callable[[DataFrame], dict[str, DataFrame]], root: str, checkpoint: str,
                      available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Write several tables under ``root`` from one parse of each micro-batch.

    ``tables`` turns a parsed micro-batch into rows per table name. Rows go to folders of their
    ``date``, if they have one, and of the batch number. A batch that is run again after a
    stop replaces its own folders, so tables that were written before the stop get no repeats.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist(StorageLevel.DISK_ONLY)
        try:
            for name, rows in tables(parsed).items():
                folders = [c for c in ("date",) if c in rows.columns] + ["batch"]
                (rows.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
                 .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(f"{root}/{name}"))
        finally:
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest version (highest batch id) of every key written by ``start_versioned_sink``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    df = spark.read.schema(full).parquet(path)
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def run_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (available-now triggers stop by themselves)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
