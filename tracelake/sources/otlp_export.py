"""Stored spans and logs as OTLP/JSON archive lines: the inverse of the decoders in ``tracelake.sources.otlp``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.scalars import timestamp_to_ns
from tracelake.operators.ranking import global_rank
from tracelake.sources.otlp import SPAN_KINDS, STATUS_CODES

LINE_SIZE = 50


def attribute_list(attributes: Column) -> Column:
    """A string map as OTLP key/value list, sorted by key; a null value is left out of its entry."""
    return F.transform(F.array_sort(F.map_entries(attributes)), lambda e: F.struct(
        e["key"].alias("key"), F.struct(e["value"].alias("stringValue")).alias("value")))


def _code(name: str, names: list[str]) -> Column:
    """Number of an OTLP enum's name, 0 for names it lacks."""
    return F.greatest(F.array_position(F.array(*map(F.lit, names)), F.col(name)) - 1, F.lit(0))


def span_records(traces: DataFrame) -> DataFrame:
    """Time, resource, scope and OTLP span of every stored span."""
    events = F.transform("Events", lambda e: F.struct(
        timestamp_to_ns(e["Timestamp"]).cast("string").alias("timeUnixNano"), e["Name"].alias("name"),
        attribute_list(e["Attributes"]).alias("attributes")))
    record = F.struct(
        F.col("TraceId").alias("traceId"), F.col("SpanId").alias("spanId"), F.col("ParentSpanId").alias("parentSpanId"),
        F.col("SpanName").alias("name"), _code("SpanKind", SPAN_KINDS).alias("kind"),
        F.col("TimestampNs").cast("string").alias("startTimeUnixNano"),
        (F.col("TimestampNs") + F.col("Duration")).cast("string").alias("endTimeUnixNano"),
        attribute_list(F.col("SpanAttributes")).alias("attributes"), events.alias("events"),
        F.struct(_code("StatusCode", STATUS_CODES).alias("code"), F.col("StatusMessage").alias("message")).alias("status"))
    return traces.select(F.col("TimestampNs").alias("ts_ns"), attribute_list(F.col("ResourceAttributes")).alias("resource"),
                         F.col("ScopeName").alias("scope"), record.alias("record"))


def log_records(logs: DataFrame) -> DataFrame:
    """Time, resource, scope and OTLP log record of every stored log."""
    ns = F.col("TimestampNs").cast("string")
    record = F.struct(
        ns.alias("timeUnixNano"), ns.alias("observedTimeUnixNano"), F.col("SeverityNumber").alias("severityNumber"),
        F.col("SeverityText").alias("severityText"), F.struct(F.col("Body").alias("stringValue")).alias("body"),
        attribute_list(F.col("LogAttributes")).alias("attributes"), F.col("TraceId").alias("traceId"),
        F.col("SpanId").alias("spanId"))
    return logs.select(F.col("TimestampNs").alias("ts_ns"), attribute_list(F.col("ResourceAttributes")).alias("resource"),
                       F.col("ScopeName").alias("scope"), record.alias("record"))


def archive_lines(records: DataFrame, member: str, envelope: tuple[str, str, str], size: int = LINE_SIZE) -> DataFrame:
    """Payload lines of ``size`` records each, in the order of time: member, line_no, ts_ns, records, payload.

    ``envelope`` names the lists of resources, scopes and records. Within a line,
    records share the entry of their resource and scope.
    """
    resources, scopes, items = envelope
    # Records move as JSON text, a fraction of the size of nested structs.
    texts = records.select("ts_ns", F.to_json(F.struct(F.col("resource").alias("attributes"))).alias("resource"),
                           F.to_json(F.struct(F.col("scope").alias("name"))).alias("scope"), F.to_json("record").alias("record"))
    line = (F.floor(F.col("seq") / size) + 1).cast("long")
    # Both groupings find their rows together by line number, so records move only once, and lines come in order.
    numbered = global_rank(texts, ["ts_ns"]).withColumn("line_no", line).repartitionByRange("line_no")
    by_scope = numbered.groupBy("line_no", "resource", "scope").agg(
        F.concat_ws(",", F.collect_list("record")).alias("found"), F.min("ts_ns").alias("ts_ns"), F.count("*").alias("n"))
    entry = F.concat(F.lit('{"resource":'), "resource", F.lit(f',"{scopes}":[{{"scope":'), "scope",
                     F.lit(f',"{items}":['), "found", F.lit("]}]}"))
    lines = by_scope.groupBy("line_no").agg(
        F.concat_ws(",", F.collect_list(entry)).alias("entries"), F.min("ts_ns").alias("ts_ns"), F.sum("n").cast("int").alias("records"))
    payload = F.concat(F.lit(f'{{"{resources}":['), "entries", F.lit("]}"))
    return (lines.select(F.lit(member).alias("member"), "line_no", "ts_ns", "records", payload.alias("payload"))
            .sortWithinPartitions("line_no"))


def export_archive(traces: DataFrame, logs: DataFrame, size: int = LINE_SIZE) -> DataFrame:
    """All spans and logs, repeats included, as lines of the archive members ``traces.json`` and ``logs.json``.

    Decoding the lines gives the stored rows again. What OTLP can't hold comes back changed: an
    unknown span kind or status as the unset one, a missing map as an empty one, a missing text as ''.
    """
    spans = archive_lines(span_records(traces), "traces.json", ("resourceSpans", "scopeSpans", "spans"), size)
    return spans.unionByName(
        archive_lines(log_records(logs), "logs.json", ("resourceLogs", "scopeLogs", "logRecords"), size))


def write_archive_lines(lines: DataFrame, path: str) -> None:
    """Write each member's lines, in the order that they come in, as gzipped text files in a folder of its name."""
    lines.select("member", "payload").write.partitionBy("member").text(path, compression="gzip")
