"""Web-server JSON access logs: parsing, normalisation to log rows, and rejects.

Each line is a JSON object with varying keys (``time_local``, ``remote_addr``,
``request``, ``status``, ...). A line is accepted when it is a JSON object whose
``time_local`` parses as ``dd/Mon/yyyy:HH:mm:ss ±hhmm``; lines that are blank
after trimming are skipped silently; every other line is a reject with a reason.

Two normalisations exist:

* ``collector`` – what a log collector stores: every JSON key (``time_local``
  included) becomes a text attribute, JSON null becomes '', ``source`` is set,
  the body is the raw line and severity is unset.
* ``replay`` – what a replayed OTLP record carries: ``time_local`` is dropped,
  severity is INFO (9) and the body is "request status bytes".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.scalars import access_body, bind, json_object_text, parse_access_time, second_of

BLANK = r"^\s*$"


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``blank``, ``attrs`` (map of the JSON object), ``ts`` (instant) and ``reason`` (NULL when accepted).

    The four columns come out of a generator: Spark neither pushes filters below it nor
    copies its expressions, so each line is parsed once whatever follows.
    """
    def judged(attrs: Column) -> Column:
        return bind(parse_access_time(attrs["time_local"]), lambda ts: F.struct(
            F.coalesce(F.col(line_col).rlike(BLANK), F.lit(True)).alias("blank"), attrs.alias("attrs"), ts.alias("ts"),
            F.when(attrs.isNull(), F.lit("not a JSON object"))
            .when(attrs["time_local"].isNull(), F.lit("missing time_local"))
            .when(ts.isNull(), F.lit("unparseable time_local")).alias("reason")))

    kept = lines.drop("blank", "attrs", "ts", "reason")
    return kept.select("*", F.inline(F.array(bind(json_object_text(line_col), judged))))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("blank") & F.col("reason").isNull())


def rejected(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected (non-blank, unparseable) lines with ``keep`` columns and the reason."""
    return parsed.filter(~F.col("blank") & F.col("reason").isNotNull()).select(*keep, "reason")


def ts_ns(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)


def access_to_logs(parsed: DataFrame, service: str = "nginx-demo", mode: str = "collector",
                   line_col: str = "line") -> DataFrame:
    """Accepted lines as log-table rows (see module doc for the two modes)."""
    ok = accepted(parsed)
    attrs = F.col("attrs")
    text = F.transform_values(attrs, lambda k, v: F.coalesce(v, F.lit("")))
    if mode == "collector":
        log_attrs = F.map_concat(F.map_filter(text, lambda k, v: k != F.lit("source")),
                                 F.create_map(F.lit("source"), F.lit(service)))
        body, sev_text, sev_num = F.col(line_col), F.lit(""), F.lit(0)
    elif mode == "replay":
        log_attrs = F.map_concat(F.map_filter(text, lambda k, v: (k != F.lit("time_local")) & (k != F.lit("source"))),
                                 F.create_map(F.lit("source"), F.lit(service)))
        body, sev_text, sev_num = access_body(attrs), F.lit("INFO"), F.lit(9)
    else:
        raise ValueError("mode is 'collector' or 'replay'")
    return ok.select(
        F.col("ts").alias("Timestamp"), second_of("ts").alias("TimestampTime"), F.lit("").alias("TraceId"),
        F.lit("").alias("SpanId"), sev_text.alias("SeverityText"), sev_num.cast("smallint").alias("SeverityNumber"),
        F.lit(service).alias("ServiceName"), body.alias("Body"), log_attrs.alias("LogAttributes"),
        F.create_map(F.lit("service.name"), F.lit(service)).alias("ResourceAttributes"),
        F.lit("").alias("ScopeName"), ts_ns(F.col("ts")).alias("TimestampNs"))


def replay_records(parsed: DataFrame, service: str = "nginx-demo") -> DataFrame:
    """Accepted lines as OTLP log-record structs in replay form, with ``ts_ns``.

    Attributes keep the line's key order, without ``time_local``, as string
    values, followed by ``source``.
    """
    ok = accepted(parsed)
    entries = F.filter(F.map_entries(F.col("attrs")), lambda e: e["key"] != F.lit("time_local"))
    attributes = F.concat(
        F.transform(entries, lambda e: F.struct(e["key"].alias("key"), F.struct(
            F.coalesce(e["value"], F.lit("")).alias("stringValue")).alias("value"))),
        F.array(F.struct(F.lit("source").alias("key"), F.struct(F.lit(service).alias("stringValue")).alias("value"))))
    ns = ts_ns(F.col("ts"))
    record = F.struct(
        ns.cast("string").alias("timeUnixNano"), ns.cast("string").alias("observedTimeUnixNano"),
        F.lit(9).alias("severityNumber"), F.lit("INFO").alias("severityText"),
        F.struct(access_body(F.col("attrs")).alias("stringValue")).alias("body"),
        attributes.alias("attributes"))
    return ok.withColumn("ts_ns", ns).withColumn("record", record)
