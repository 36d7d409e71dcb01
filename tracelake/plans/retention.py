"""Jobs that make stored telemetry fit for long keeping or for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators.sampling import kept_traces, rows_of_traces
from tracelake.plans import common as C
from tracelake.session import run_dir, spread
from tracelake.sources.pseudonyms import pseudonymise
from tracelake.sources.sinks import write_signal
from tracelake.tables import read_table


def tail_sample_traces(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Keep failed and slow traces and a tenth of the others; returns one row per kept trace.

    Writes ``kept_traces``, and the spans and logs that stay as ``otel_traces`` and ``otel_logs``, to
    ``out``, or else to a new folder of this run.
    """
    traces, logs = C.traces(spark, root), C.logs(spark, root)
    out = out or run_dir(spark, "tail-sample")
    chosen = kept_traces(traces, logs)
    chosen.write.parquet(f"{out}/kept_traces")
    kept = spark.read.schema(chosen.schema).parquet(f"{out}/kept_traces")
    write_signal(rows_of_traces(traces, kept), f"{out}/otel_traces", "otel_traces")
    write_signal(rows_of_traces(logs, kept), f"{out}/otel_logs", "otel_logs")
    return kept


def pseudonymise_access_log(spark: SparkSession, root: str, secret: str = "demo-key") -> DataFrame:
    """Access lines that still load, without client addresses, user names and search terms."""
    return pseudonymise(spread(read_table(spark, root, "access_lines"), "file", "line_no"), secret)
