"""Decoding and ingestion against a plain-Python JSON reader, and encode/decode round trips."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tracelake.plans import ingest as PI
from tracelake.plans import timeline as PT
from tracelake.sources import access_log as A
from tracelake.sources import otlp as O
from tracelake.sources.legacy import migrate_legacy
from tracelake.tables import OTLP_PAYLOADS


def _text(v):
    for k in ("stringValue", "intValue", "boolValue", "doubleValue"):
        if k in v:
            x = v[k]
            return ("true" if x else "false") if isinstance(x, bool) else str(x)
    return None


def _attrs(lst):
    out = {}
    for kv in lst or []:
        out[kv["key"]] = _text(kv["value"])
    return out


def python_logs(payload_rows):
    out = []
    for r in payload_rows:
        if r["member"] != "logs.json" or not r["payload"].strip():
            continue
        try:
            env = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(env, dict) or not isinstance(env.get("resourceLogs"), list):
            continue
        for rl in env["resourceLogs"]:
            res = _attrs(rl.get("resource", {}).get("attributes"))
            for sl in rl.get("scopeLogs", []):
                for rec in sl.get("logRecords", []):
                    t = int(rec.get("timeUnixNano") or 0)
                    ns = t if t else int(rec.get("observedTimeUnixNano") or 0)
                    out.append((ns, rec.get("severityText", ""), res.get("service.name", ""),
                                rec.get("body", {}).get("stringValue", ""),
                                tuple(sorted(_attrs(rec.get("attributes")).items()))))
    return sorted(out)


def test_decode_logs_matches_python(spark, small_dir):
    src = spark.read.parquet(f"{small_dir}/otlp_payloads.parquet").collect()
    got = PI.decode_otlp_logs(spark, small_dir).collect()
    rows = sorted((r["TimestampNs"], r["SeverityText"], r["ServiceName"], r["Body"],
                   tuple(sorted(r["LogAttributes"].items()))) for r in got)
    assert rows == python_logs(src)
    for r in got:
        assert r["Timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() * 10**6 // 1 == r["TimestampNs"] // 1000


def test_decode_odd_lines(spark):
    # Made-up payload lines covering bare and quoted times, blanks around colons, a repeated
    # attribute key, a truncated line and a blank line.
    good = ('{"resourceLogs":[{"resource":{"attributes":[{"key":"service.name","value":{"stringValue":"svc"}}]},'
            '"scopeLogs":[{"scope":{"name":"sc"},"logRecords":[{"timeUnixNano" : 1772409600000000001,'
            '"severityText":"Error","body":{"stringValue":"x "},"attributes":[{"key":"k","value":{"intValue":"1"}},'
            '{"key":"k","value":{"boolValue":true}}]},{"timeUnixNano":"0","observedTimeUnixNano":"5"}]}]}]}')
    rows = [("a.tar.gz", "logs.json", 1, good), ("a.tar.gz", "logs.json", 2, good[:40]),
            ("a.tar.gz", "logs.json", 3, "   "), ("a.tar.gz", "README.txt", 1, "notes")]
    df = spark.createDataFrame(rows, OTLP_PAYLOADS)
    out = O.decode_logs(O.parse_payloads(df.filter("member = 'logs.json'"), "logs")).orderBy("TimestampNs").collect()
    assert [r["TimestampNs"] for r in out] == [5, 1772409600000000001]
    assert out[1]["LogAttributes"] == {"k": "true"} and out[1]["Body"] == "x " and out[1]["ScopeName"] == "sc"
    assert out[0]["SeverityNumber"] == 0 and out[0]["ServiceName"] == "svc"
    counts = {r["signal"]: r for r in PI.load_otlp_archive(df, _fresh(spark)).collect()}
    assert (counts["logs"]["payloads"], counts["logs"]["rejected"], counts["logs"]["records"]) == (1, 1, 2)
    assert counts["traces"]["payloads"] == 0


def _fresh(spark):
    from tracelake.session import run_dir
    return run_dir(spark, "test")


def test_archive_counts_match_python(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/otlp_payloads.parquet").collect()
    expected = {}
    for r in src:
        sig = r["member"][:-5] if r["member"].endswith(".json") else None
        if sig not in ("traces", "logs", "metrics") or not r["payload"].strip():
            continue
        key = {"traces": "resourceSpans", "logs": "resourceLogs", "metrics": "resourceMetrics"}[sig]
        try:
            ok = isinstance(json.loads(r["payload"]).get(key), list)
        except (ValueError, AttributeError):
            ok = False
        e = expected.setdefault(sig, [0, 0])
        e[0 if ok else 1] += 1
    got = {r["signal"]: (r["payloads"], r["rejected"]) for r in PI.ingest_otlp_archive(spark, odd_dir).collect()}
    assert got == {k: tuple(v) for k, v in expected.items()} | {k: (0, 0) for k in got if k not in expected}


def test_access_log_matches_python(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/access_lines.parquet").collect()
    expected = []
    for r in src:
        if not r["line"].strip():
            continue
        try:
            obj = json.loads(r["line"])
            t = dt.datetime.strptime(obj["time_local"], "%d/%b/%Y:%H:%M:%S %z")
        except Exception:
            continue
        if not isinstance(obj, dict):
            continue
        expected.append((int(t.timestamp()) * 10**9, r["line"], obj.get("status")))
    got = PI.ingest_access_log(spark, odd_dir).collect()
    rows = sorted((r["TimestampNs"], r["Body"], r["LogAttributes"].get("status")) for r in got)
    exp = sorted((ns, line, None if s is None else str(s)) for ns, line, s in expected)
    assert [(a, b) for a, b, _ in rows] == [(a, b) for a, b, _ in exp]
    assert all(r["LogAttributes"]["source"] == "nginx-demo" and r["SeverityNumber"] == 0 for r in got)


def test_access_batches_decode_back_to_records(spark, small_dir):
    batches = PT.access_log_to_otlp_batches(spark, small_dir)
    assert batches.filter(F.col("records") > 50).count() == 0
    as_payloads = batches.select(F.lit("x").alias("archive"), F.lit("logs.json").alias("member"),
                                 F.col("batch_no").alias("line_no"), "payload")
    decoded = O.decode_logs(O.parse_payloads(as_payloads, "logs"))
    parsed = A.parse_access_lines(spark.read.parquet(f"{small_dir}/access_lines.parquet"))
    records = A.replay_records(parsed)
    assert decoded.count() == records.count() == batches.agg(F.sum("records")).first()[0]
    row = decoded.filter(F.col("LogAttributes")["source"] == "nginx-demo").first()
    assert row["SeverityText"] == "INFO" and row["SeverityNumber"] == 9 and "time_local" not in row["LogAttributes"]


def test_legacy_migration(spark):
    df = spark.createDataFrame(
        [(None, "span", "svc", "op", 1.2345675, None, "op", {"a": "x"}, {"a": 1.0, "n": 2.5}),
         (None, "log", "svc", None, None, "WARN", "hello", {}, {"n": 3.0}),
         (None, "other", "svc", None, None, None, "", {}, {})],
        "timestamp timestamp, type string, _service string, span_name string, _duration double, "
        "severity_text string, _hdx_body string, _string_attributes map<string,string>, "
        "_number_attributes map<string,double>")
    out = {r["target"]: r for r in migrate_legacy(df).collect()}
    assert set(out) == {"otel_traces", "otel_logs"}
    assert out["otel_traces"]["Duration"] == 1234568 and out["otel_traces"]["Attributes"] == {"a": "x", "n": "2.5"}
    assert out["otel_logs"]["Body"] == "hello" and out["otel_logs"]["SeverityText"] == "WARN"


KINDS = ["SPAN_KIND_UNSPECIFIED", "SPAN_KIND_INTERNAL", "SPAN_KIND_SERVER", "SPAN_KIND_CLIENT", "SPAN_KIND_PRODUCER",
         "SPAN_KIND_CONSUMER"]
CODES = ["STATUS_CODE_UNSET", "STATUS_CODE_OK", "STATUS_CODE_ERROR"]


def _envelopes(rows, member, key):
    for r in rows:
        if r["member"] != member or not r["payload"].strip():
            continue
        try:
            env = json.loads(r["payload"])
        except ValueError:
            continue
        if isinstance(env, dict) and isinstance(env.get(key), list):
            yield env


def test_decode_traces_matches_python(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/otlp_payloads.parquet").collect()
    expected = []
    for env in _envelopes(src, "traces.json", "resourceSpans"):
        for rs in env["resourceSpans"]:
            res = _attrs(rs.get("resource", {}).get("attributes"))
            for ss in rs.get("scopeSpans", []):
                for sp in ss.get("spans", []):
                    start, end = int(sp["startTimeUnixNano"]), int(sp["endTimeUnixNano"])
                    code = (sp.get("status") or {}).get("code", 0)
                    events = tuple((int(e["timeUnixNano"]) // 1000, e.get("name", ""),
                                    tuple(sorted(_attrs(e.get("attributes")).items())))
                                   for e in sp.get("events", []))
                    expected.append((sp.get("traceId", ""), sp.get("spanId", ""), sp.get("parentSpanId", ""),
                                     sp.get("name", ""), KINDS[int(sp.get("kind", 0))], res.get("service.name", ""),
                                     end - start, CODES[int(code)], start,
                                     tuple(sorted(_attrs(sp.get("attributes")).items())), events))
    got = []
    for r in PI.decode_otlp_traces(spark, odd_dir).collect():
        events = tuple((int(e["Timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() * 10**6 + 0.5), e["Name"],
                        tuple(sorted(e["Attributes"].items()))) for e in r["Events"])
        got.append((r["TraceId"], r["SpanId"], r["ParentSpanId"], r["SpanName"], r["SpanKind"], r["ServiceName"],
                    r["Duration"], r["StatusCode"], r["TimestampNs"], tuple(sorted(r["SpanAttributes"].items())),
                    events))
    assert sorted(got) == sorted(expected)


def test_decode_metrics_matches_python(spark, odd_dir):
    src = spark.read.parquet(f"{odd_dir}/otlp_payloads.parquet").collect()
    expected = []
    for env in _envelopes(src, "metrics.json", "resourceMetrics"):
        for rm in env["resourceMetrics"]:
            res = _attrs(rm.get("resource", {}).get("attributes"))
            for sm in rm.get("scopeMetrics", []):
                for m in sm.get("metrics", []):
                    for kind, temporality in (("gauge", 0), ("sum", None)):
                        if kind not in m:
                            continue
                        t = temporality if temporality is not None else int(m[kind].get("aggregationTemporality", 0))
                        for p in m[kind].get("dataPoints", []):
                            v = float(p["asDouble"]) if "asDouble" in p else float(p["asInt"])
                            expected.append((kind, m.get("name", ""), res.get("service.name", ""),
                                             int(p["timeUnixNano"]), v, t,
                                             tuple(sorted(_attrs(p.get("attributes")).items()))))
    got = [(r["metric_type"], r["MetricName"], r["ServiceName"], r["TimestampNs"], r["Value"],
            r["AggregationTemporality"], tuple(sorted(r["Attributes"].items())))
           for r in PI.decode_otlp_metrics(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected)
