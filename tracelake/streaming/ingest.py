"""Continuous ingestion of access logs and OTLP payloads into signal tables.

Both jobs reuse the batch decoders. Each is one streaming query that parses a line
once and writes all its tables, partitioned by date, with rejected lines set aside.
Late data is kept: nothing here has a watermark. Stopping and restarting with the
same checkpoint resumes where the job stopped, without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelake.functions.scalars import utc_date
from tracelake.sources import access_log as A
from tracelake.sources import otlp as O
from tracelake.streaming.sinks import start_table_sinks
from tracelake.tables import METRIC_TABLES, SCHEMAS, TIME_COLUMN


def stream_access_log(lines: DataFrame, root: str, checkpoint: str, service: str = "nginx-demo",
                      available_now: bool = True) -> list[StreamingQuery]:
    """Start the access-log ingestion: accepted rows to ``<root>/otel_logs``, others to ``<root>/rejected``."""
    def outputs(parsed: DataFrame) -> dict[str, DataFrame]:
        return {"otel_logs": A.access_to_logs(parsed, service, "collector").withColumn("date", utc_date("Timestamp")),
                "rejected": A.rejected(parsed, ["file", "line_no", "line"])}

    return [start_table_sinks(lines, A.parse_access_lines, outputs, root, checkpoint, available_now)]


def otlp_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Rows of every signal table with their date, and the line ledger, from ``parse_all_signals`` output."""
    tables = {"otel_traces": O.decode_traces(O.signal_view(parsed, "traces")),
              "otel_logs": O.decode_logs(O.signal_view(parsed, "logs"))}
    for kind, df in O.decode_metrics(O.signal_view(parsed, "metrics")).items():
        tables[METRIC_TABLES[kind]] = df.select(*SCHEMAS[METRIC_TABLES[kind]].names)
    ledger = parsed.filter(~F.col("blank")).select(
        "archive", "member", "line_no", "signal",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
    return {t: df.withColumn("date", utc_date(TIME_COLUMN[t])) for t, df in tables.items()} | {"ingest_ledger": ledger}


def stream_otlp(payloads: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start OTLP ingestion into the signal tables under ``root``, plus a line ledger.

    The ledger (``<root>/ingest_ledger``) records every non-blank line of a
    signal member with ``status`` 'accepted' or 'rejected' and the reason; the
    rejected lines in it are the quarantine.
    """
    return [start_table_sinks(payloads, O.parse_all_signals, otlp_tables, root, checkpoint, available_now)]
