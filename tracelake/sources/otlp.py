"""OTLP/JSON payloads: declared envelope schemas, decoding to signal tables, encoding batches.

Every payload line is one OTLP/JSON export batch: ``resourceSpans``,
``resourceLogs`` or ``resourceMetrics``. Envelopes are parsed with declared
schemas (nothing is inferred) by ``from_json``. Nanosecond times and
``intValue`` may be quoted or bare digits, so they are read as text and cast;
Spark keeps the text of any JSON token read as a string. Attribute values
become text (stringValue as is, intValue digits, boolValue 'true'/'false',
doubleValue its number text), and the last of a repeated key wins.

A line is rejected when it is not a JSON object holding its signal's envelope
array. Decoding is map-only (three nested ``explode``s), so the same functions
serve batch and streaming ingestion.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.scalars import bind, map_from_entries_last_wins, ns_to_timestamp, second_of, strict_json

S = T.StringType()


def _st(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ANY_VALUE = _st(("stringValue", S), ("intValue", S), ("doubleValue", S), ("boolValue", S), ("arrayValue", S),
                ("kvlistValue", S), ("bytesValue", S))
KEY_VALUE = _st(("key", S), ("value", ANY_VALUE))
ATTRS = T.ArrayType(KEY_VALUE)
RESOURCE = _st(("attributes", ATTRS))
SCOPE = _st(("name", S), ("version", S))

LOG_RECORD = _st(("timeUnixNano", S), ("observedTimeUnixNano", S), ("severityNumber", S), ("severityText", S),
                 ("body", ANY_VALUE), ("attributes", ATTRS), ("traceId", S), ("spanId", S))
LOGS_ENVELOPE = _st(("resourceLogs", T.ArrayType(_st(
    ("resource", RESOURCE), ("scopeLogs", T.ArrayType(_st(("scope", SCOPE), ("logRecords", T.ArrayType(LOG_RECORD)))))))))

EVENT = _st(("timeUnixNano", S), ("name", S), ("attributes", ATTRS))
SPAN = _st(("traceId", S), ("spanId", S), ("parentSpanId", S), ("name", S), ("kind", S),
           ("startTimeUnixNano", S), ("endTimeUnixNano", S), ("attributes", ATTRS), ("events", T.ArrayType(EVENT)),
           ("status", _st(("code", S), ("message", S))))
TRACES_ENVELOPE = _st(("resourceSpans", T.ArrayType(_st(
    ("resource", RESOURCE), ("scopeSpans", T.ArrayType(_st(("scope", SCOPE), ("spans", T.ArrayType(SPAN)))))))))

NUMBER_POINT = _st(("timeUnixNano", S), ("startTimeUnixNano", S), ("asDouble", S), ("asInt", S),
                   ("attributes", ATTRS))
HIST_POINT = _st(("timeUnixNano", S), ("startTimeUnixNano", S), ("count", S), ("sum", S),
                 ("bucketCounts", T.ArrayType(S)), ("explicitBounds", T.ArrayType(S)), ("attributes", ATTRS))
EXP_POINT = _st(("timeUnixNano", S), ("startTimeUnixNano", S), ("count", S), ("sum", S), ("scale", S),
                ("zeroCount", S), ("positive", _st(("offset", S), ("bucketCounts", T.ArrayType(S)))),
                ("attributes", ATTRS))
SUMMARY_POINT = _st(("timeUnixNano", S), ("startTimeUnixNano", S), ("count", S), ("sum", S),
                    ("quantileValues", T.ArrayType(_st(("quantile", S), ("value", S)))), ("attributes", ATTRS))
METRIC = _st(("name", S), ("description", S), ("unit", S),
             ("gauge", _st(("dataPoints", T.ArrayType(NUMBER_POINT)))),
             ("sum", _st(("dataPoints", T.ArrayType(NUMBER_POINT)), ("aggregationTemporality", S),
                         ("isMonotonic", S))),
             ("histogram", _st(("dataPoints", T.ArrayType(HIST_POINT)), ("aggregationTemporality", S))),
             ("exponentialHistogram", _st(("dataPoints", T.ArrayType(EXP_POINT)), ("aggregationTemporality", S))),
             ("summary", _st(("dataPoints", T.ArrayType(SUMMARY_POINT)))))
METRICS_ENVELOPE = _st(("resourceMetrics", T.ArrayType(_st(
    ("resource", RESOURCE), ("scopeMetrics", T.ArrayType(_st(("scope", SCOPE), ("metrics", T.ArrayType(METRIC)))))))))

ENVELOPES = {"traces": ("resourceSpans", TRACES_ENVELOPE), "logs": ("resourceLogs", LOGS_ENVELOPE),
             "metrics": ("resourceMetrics", METRICS_ENVELOPE)}

SIGNALS = ("traces", "logs", "metrics")

# Span kind and status code numbers, as the OTLP enums list them.
SPAN_KINDS = ["SPAN_KIND_UNSPECIFIED", "SPAN_KIND_INTERNAL", "SPAN_KIND_SERVER", "SPAN_KIND_CLIENT",
              "SPAN_KIND_PRODUCER", "SPAN_KIND_CONSUMER"]
STATUS_CODES = ["STATUS_CODE_UNSET", "STATUS_CODE_OK", "STATUS_CODE_ERROR"]


def any_value_text(v: Column) -> Column:
    """Text of an OTLP AnyValue."""
    return F.coalesce(v["stringValue"], v["intValue"], v["boolValue"], v["doubleValue"], v["arrayValue"],
                      v["kvlistValue"], v["bytesValue"])


def attributes_map(attrs: Column) -> Column:
    """OTLP key/value list to a string map; the last repeated key wins; a missing list is empty."""
    entries = F.transform(attrs, lambda kv: F.struct(kv["key"].alias("key"), any_value_text(kv["value"]).alias("value")))
    return map_from_entries_last_wins(entries)


def _ns(c: Column) -> Column:
    return F.trim(c).try_cast("long")


def _enum(c: Column, names: list[str], absent: str) -> Column:
    code = F.trim(c)
    by_number = F.element_at(F.array(*[F.lit(n) for n in names]), code.try_cast("int") + 1)
    return (F.when(c.isNull(), F.lit(absent))
            .when(code.rlike(f"^[0-{len(names) - 1}]$"), by_number)
            .when(F.array_contains(F.array(*[F.lit(n) for n in names]), code), code)
            .otherwise(F.lit(absent)))


def signal_of(member: Column) -> Column:
    """Signal name of an archive member: 'traces.json' -> 'traces'."""
    return F.regexp_replace(member, r"\.json$", "")


def parse_payloads(payloads: DataFrame, signal: str, payload_col: str = "payload") -> DataFrame:
    """Add ``env`` (the parsed envelope), ``blank`` and ``reason`` (NULL when the line is accepted).

    They come out of a generator, which keeps Spark from parsing a line again for each later use.
    """
    key, schema = ENVELOPES[signal]
    p = F.col(payload_col)
    outcome = bind(strict_json(p, schema), lambda env: F.struct(
        env.alias("env"), F.coalesce(p.rlike(r"^\s*$"), F.lit(True)).alias("blank"),
        F.when(env.isNull() | env[key].isNull(), F.lit(f"not a JSON object with {key}")).alias("reason")))
    return payloads.drop("env", "blank", "reason").select("*", F.inline(F.array(outcome)))


def parse_all_signals(payloads: DataFrame) -> DataFrame:
    """Parse every line of the signal members with its own envelope, once.

    Adds ``signal``, one ``env_<signal>`` column per signal (NULL for other
    members), ``blank`` and ``reason``; lines of other members are dropped.
    """
    df = payloads.withColumn("signal", signal_of(F.col("member"))).filter(F.col("signal").isin(*SIGNALS))
    envelopes = F.struct(*[F.when(F.col("signal") == sig, strict_json("payload", ENVELOPES[sig][1])).alias(sig)
                           for sig in SIGNALS])

    def judged(env: Column) -> Column:
        found = reduce(or_, [env[sig][ENVELOPES[sig][0]].isNotNull() for sig in SIGNALS])
        reason = F.concat(F.lit("not a JSON object with the "), F.col("signal"), F.lit(" envelope"))
        return F.struct(*[env[sig].alias(f"env_{sig}") for sig in SIGNALS],
                        F.coalesce(F.col("payload").rlike(r"^\s*$"), F.lit(True)).alias("blank"),
                        F.when(~found, reason).alias("reason"))

    return df.select("*", F.inline(F.array(bind(envelopes, judged))))


def signal_view(parsed: DataFrame, signal: str) -> DataFrame:
    """The lines of one signal from ``parse_all_signals``, with their envelope as ``env``."""
    return parsed.filter(F.col("signal") == signal).withColumn("env", F.col(f"env_{signal}"))


def _resources(accepted: DataFrame, field: str) -> DataFrame:
    """One row per resource with its attributes as a map, built before its records are unpacked."""
    resources = accepted.select(F.explode(field).alias("r"))
    return resources.select("r", attributes_map(F.col("r.resource.attributes")).alias("res_attrs"))


def decode_logs(parsed: DataFrame) -> DataFrame:
    """Log-table rows, one per ``logRecords`` element of accepted lines."""
    ok = parsed.filter(~F.col("blank") & F.col("reason").isNull())
    r = _resources(ok, "env.resourceLogs")
    s = r.select("res_attrs", F.explode("r.scopeLogs").alias("s"))
    x = s.select("res_attrs", F.col("s.scope").alias("scope"), F.explode("s.logRecords").alias("x"))
    res_attrs = F.col("res_attrs")
    t = _ns(x["x.timeUnixNano"])
    o = _ns(x["x.observedTimeUnixNano"])
    ns = F.when(t.isNull() | (t == 0), o).otherwise(t)
    out = x.select(
        ns.alias("TimestampNs"),
        F.coalesce(F.col("x.traceId"), F.lit("")).alias("TraceId"),
        F.coalesce(F.col("x.spanId"), F.lit("")).alias("SpanId"),
        F.coalesce(F.col("x.severityText"), F.lit("")).alias("SeverityText"),
        F.coalesce(F.trim(F.col("x.severityNumber")).try_cast("smallint"), F.lit(0).cast("smallint"))
        .alias("SeverityNumber"),
        F.coalesce(res_attrs["service.name"], F.lit("")).alias("ServiceName"),
        F.coalesce(F.col("x.body.stringValue"), F.lit("")).alias("Body"),
        attributes_map(F.col("x.attributes")).alias("LogAttributes"),
        res_attrs.alias("ResourceAttributes"),
        F.coalesce(F.col("scope.name"), F.lit("")).alias("ScopeName"))
    ts = ns_to_timestamp("TimestampNs")
    return out.select(ts.alias("Timestamp"), second_of(ts).alias("TimestampTime"), "TraceId", "SpanId",
                      "SeverityText", "SeverityNumber", "ServiceName", "Body", "LogAttributes", "ResourceAttributes",
                      "ScopeName", "TimestampNs")


def decode_traces(parsed: DataFrame) -> DataFrame:
    """Span-table rows with their events, one per ``spans`` element of accepted lines."""
    ok = parsed.filter(~F.col("blank") & F.col("reason").isNull())
    r = _resources(ok, "env.resourceSpans")
    s = r.select("res_attrs", F.explode("r.scopeSpans").alias("s"))
    x = s.select("res_attrs", F.col("s.scope").alias("scope"), F.explode("s.spans").alias("x"))
    res_attrs = F.col("res_attrs")
    start = _ns(F.col("x.startTimeUnixNano"))
    end = _ns(F.col("x.endTimeUnixNano"))
    events = F.transform(F.coalesce(F.col("x.events"), F.array().cast(T.ArrayType(EVENT))), lambda e: F.struct(
        ns_to_timestamp(_ns(e["timeUnixNano"])).alias("Timestamp"), F.coalesce(e["name"], F.lit("")).alias("Name"),
        attributes_map(e["attributes"]).alias("Attributes")))
    return x.select(
        ns_to_timestamp(start).alias("Timestamp"),
        F.coalesce(F.col("x.traceId"), F.lit("")).alias("TraceId"),
        F.coalesce(F.col("x.spanId"), F.lit("")).alias("SpanId"),
        F.coalesce(F.col("x.parentSpanId"), F.lit("")).alias("ParentSpanId"),
        F.coalesce(F.col("x.name"), F.lit("")).alias("SpanName"),
        _enum(F.col("x.kind"), SPAN_KINDS, SPAN_KINDS[0]).alias("SpanKind"),
        F.coalesce(res_attrs["service.name"], F.lit("")).alias("ServiceName"),
        (end - start).alias("Duration"),
        _enum(F.col("x.status.code"), STATUS_CODES, STATUS_CODES[0]).alias("StatusCode"),
        F.coalesce(F.col("x.status.message"), F.lit("")).alias("StatusMessage"),
        attributes_map(F.col("x.attributes")).alias("SpanAttributes"),
        res_attrs.alias("ResourceAttributes"),
        F.coalesce(F.col("scope.name"), F.lit("")).alias("ScopeName"),
        events.alias("Events"),
        start.alias("TimestampNs"))


def metric_rows(parsed: DataFrame) -> DataFrame:
    """One row per metric of accepted lines: the metric struct with its resource attributes and service."""
    ok = parsed.filter(~F.col("blank") & F.col("reason").isNull())
    s = _resources(ok, "env.resourceMetrics").select("res_attrs", F.explode("r.scopeMetrics").alias("s"))
    m = s.select("res_attrs", F.explode("s.metrics").alias("m"))
    res_attrs = F.col("res_attrs")
    return m.select("m", res_attrs.alias("ResourceAttributes"),
                    F.coalesce(res_attrs["service.name"], F.lit("")).alias("ServiceName"))


def _head(point: str) -> list[Column]:
    ns = _ns(F.col(f"{point}.timeUnixNano"))
    return [ns_to_timestamp(ns).alias("TimeUnix"), F.coalesce(F.col("m.name"), F.lit("")).alias("MetricName"),
            F.coalesce(F.col("m.description"), F.lit("")).alias("MetricDescription"),
            F.coalesce(F.col("m.unit"), F.lit("")).alias("MetricUnit"), "ServiceName"]


def _number(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def decode_metrics(parsed: DataFrame) -> dict[str, DataFrame]:
    """Metric points of accepted lines, one DataFrame per metric type (gauge, sum, histogram, ...)."""
    return decode_metric_rows(metric_rows(parsed))


def decode_metric_rows(m: DataFrame) -> dict[str, DataFrame]:
    """Metric points of ``metric_rows`` output, one DataFrame per metric type."""
    tail = [attributes_map(F.col("p.attributes")).alias("Attributes"), "ResourceAttributes",
            _ns(F.col("p.timeUnixNano")).alias("TimestampNs")]
    value = F.coalesce(_number(F.col("p.asDouble")), _number(F.col("p.asInt")))

    gauge = m.select("*", F.explode("m.gauge.dataPoints").alias("p")).select(*_head("p"), value.alias("Value"), *tail)
    temporality = F.trim(F.col("m.sum.aggregationTemporality")).try_cast("int")
    sums = m.select("*", F.explode("m.sum.dataPoints").alias("p")).select(
        *_head("p"), value.alias("Value"), *tail, temporality.alias("AggregationTemporality"))

    hist_t = F.trim(F.col("m.histogram.aggregationTemporality")).try_cast("int")
    hist = m.select("*", F.explode("m.histogram.dataPoints").alias("p")).select(
        *_head("p"), hist_t.alias("AggregationTemporality"), _ns(F.col("p.count")).alias("Count"),
        _number(F.col("p.sum")).alias("Sum"),
        F.transform(F.coalesce(F.col("p.bucketCounts"), F.array().cast("array<string>")), _ns).alias("BucketCounts"),
        F.transform(F.coalesce(F.col("p.explicitBounds"), F.array().cast("array<string>")), _number)
        .alias("ExplicitBounds"), *tail)

    summary = m.select("*", F.explode("m.summary.dataPoints").alias("p")).select(
        *_head("p"), F.lit(2).alias("AggregationTemporality"), _ns(F.col("p.count")).alias("Count"),
        _number(F.col("p.sum")).alias("Sum"),
        F.transform(F.coalesce(F.col("p.quantileValues"), F.array().cast("array<struct<quantile:string,value:string>>")),
                    lambda q: F.struct(_number(q["quantile"]).alias("Quantile"), _number(q["value"]).alias("Value")))
        .alias("ValueAtQuantiles"), *tail)

    exp_t = F.trim(F.col("m.exponentialHistogram.aggregationTemporality")).try_cast("int")
    exp = m.select("*", F.explode("m.exponentialHistogram.dataPoints").alias("p")).select(
        ns_to_timestamp(_ns(F.col("p.timeUnixNano"))).alias("TimeUnix"),
        F.coalesce(F.col("m.name"), F.lit("")).alias("MetricName"),
        F.coalesce(F.col("m.unit"), F.lit("")).alias("MetricUnit"), "ServiceName",
        exp_t.alias("AggregationTemporality"), _ns(F.col("p.count")).alias("Count"),
        _number(F.col("p.sum")).alias("Sum"), F.trim(F.col("p.scale")).try_cast("int").alias("Scale"),
        F.coalesce(_ns(F.col("p.zeroCount")), F.lit(0).cast("long")).alias("ZeroCount"),
        F.coalesce(F.trim(F.col("p.positive.offset")).try_cast("int"), F.lit(0)).alias("PositiveOffset"),
        F.transform(F.coalesce(F.col("p.positive.bucketCounts"), F.array().cast("array<string>")), _ns)
        .alias("PositiveBucketCounts"), *tail)

    return {"gauge": gauge, "sum": sums, "histogram": hist, "summary": summary, "exponential_histogram": exp}


def gauge_and_sum_points(points: dict[str, DataFrame]) -> DataFrame:
    """Gauge and sum points in one frame with ``metric_type``; gauges get temporality 0."""
    g = points["gauge"].select(F.lit("gauge").alias("metric_type"), "*", F.lit(0).alias("AggregationTemporality"))
    s = points["sum"].select(F.lit("sum").alias("metric_type"), "*")
    cols = ["metric_type", "MetricName", "MetricDescription", "MetricUnit", "ServiceName", "TimeUnix", "TimestampNs",
            "Value", "AggregationTemporality", "Attributes", "ResourceAttributes"]
    return g.select(*cols).unionByName(s.select(*cols))


def encode_log_batches(records: DataFrame, batch_col: str = "batch_no", order_col: str = "seq",
                       service: str = "nginx-demo") -> DataFrame:
    """Pack log-record structs into one ``resourceLogs`` payload per batch, records in ``order_col`` order.

    Batches are small and fixed in size, so collecting a batch's records is bounded.
    """
    grouped = records.groupBy(batch_col).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col("record").alias("r")))).alias("_l"),
        F.min("ts_ns").alias("ts_ns"), F.count(F.lit(1)).cast("int").alias("records"))
    resource = F.struct(F.array(F.struct(F.lit("service.name").alias("key"),
                                         F.struct(F.lit(service).alias("stringValue")).alias("value"))).alias("attributes"))
    envelope = F.struct(F.array(F.struct(
        resource.alias("resource"),
        F.array(F.struct(F.transform("_l", lambda x: x["r"]).alias("logRecords"))).alias("scopeLogs"))).alias("resourceLogs"))
    return grouped.select(batch_col, "ts_ns", "records", F.to_json(envelope).alias("payload"))
