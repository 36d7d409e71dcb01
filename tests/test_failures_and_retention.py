"""Causes of failures, tail sampling and pseudonyms on small made-up tables, against plain-Python versions."""

import hashlib
import json
import random

from tracelake.operators.failures import error_origins, failure_attributes, load_at_failures
from tracelake.operators.sampling import kept_traces, rows_of_traces
from tracelake.plans.retention import tail_sample_traces
from tracelake.sources.access_log import accepted, parse_access_lines
from tracelake.sources.pseudonyms import change_texts, pseudonymise

ERROR, OK = "STATUS_CODE_ERROR", "STATUS_CODE_OK"


def test_errors_are_followed_to_the_last_caller_they_broke(spark):
    spans = [("t", "front", "", "frontend", OK), ("t", "check", "front", "checkout", ERROR), ("t", "pay", "check", "payment", ERROR),
             ("t", "fine", "pay", "ledger", OK), ("alone", "x", "gone", "payment", ERROR),
             ("circle", "a", "b", "cart", ERROR), ("circle", "b", "a", "cart", ERROR), ("circle", "into", "a", "cart", ERROR),
             ("self", "s", "s", "cart", ERROR), ("no id", "", "", "ads", ERROR), ("no id", "child", "", "ads", ERROR)]
    spans += [("deep", f"d{i}", f"d{i - 1}" if i else "", f"s{i}", ERROR) for i in range(13)]
    df = spark.createDataFrame([(*s[:4], "op", s[4]) for s in [*spans, *spans[:3]]],
                               "TraceId string, SpanId string, ParentSpanId string, ServiceName string, SpanName string, StatusCode string")
    found = {(r["origin_service"], r["surfaced_service"]): (r["errors"], r["traces"], r["max_hops"]) for r in error_origins(df).collect()}
    assert found == {("payment", "checkout"): (1, 1, 1), ("payment", "payment"): (1, 1, 0), ("ads", "ads"): (2, 1, 0),
                     ("s12", "s0"): (1, 1, 12)}
    assert error_origins(df.limit(0)).count() == 0


def test_attributes_of_failures_are_compared_exactly(spark):
    rows = [("t", f"f{i}", "a", ERROR, {"host": "h1" if i < 3 else "h2", "same": "x", "gone": None}, {}) for i in range(4)]
    rows += [("t", f"o{i}", "a", OK, {"host": "h1" if i < 10 else "h2", "same": "x"}, {"v": "1"}) for i in range(100)]
    rows += [("t", f"b{i}", "only failures", ERROR, {"host": "h1"}, None) for i in range(20)]
    df = spark.createDataFrame(rows + rows[:5], "TraceId string, SpanId string, ServiceName string, StatusCode string,"
                               "SpanAttributes map<string,string>, ResourceAttributes map<string,string>")
    assert [tuple(r) for r in failure_attributes(df).collect()] == [("a", "SpanAttributes", "host", "h1", 13, 3, 0.75, 0.1)]


def test_spans_read_the_latest_point_before_them(spark):
    rng = random.Random(3)
    hour = 3_600_000_000_000
    points = [(rng.choice("ab"), "cpu", rng.randrange(40) * hour // 4, float(rng.randrange(9))) for _ in range(60)]
    points += [("a", "cpu", 5, float("nan")), ("a", "other", 0, 1.0)]
    spans = [("t", str(i), rng.choice("abc"), rng.randrange(60) * hour // 4, rng.choice([ERROR, OK])) for i in range(300)]
    expected = {}
    for _, _, service, at, status in spans:
        known = [(t, v) for s, m, t, v in points if s == service and m == "cpu" and t <= at and v == v]
        if known:
            expected.setdefault(service, {ERROR: [], OK: []})[status].append(max(known)[1])
    found = load_at_failures(
        spark.createDataFrame(spans + spans[:9], "TraceId string, SpanId string, ServiceName string, TimestampNs long, StatusCode string"),
        spark.createDataFrame(points + points[:9], "ServiceName string, MetricName string, TimestampNs long, Value double"), ["cpu"])
    got = {r["ServiceName"]: (r["failed_spans"], r["other_spans"], round(r["failed_mean"], 9), round(r["other_mean"], 9))
           for r in found.collect()}
    assert got == {s: (len(v[ERROR]), len(v[OK]), round(sum(v[ERROR]) / len(v[ERROR]), 9), round(sum(v[OK]) / len(v[OK]), 9))
                   for s, v in expected.items()}


def test_kept_traces_do_not_depend_on_other_rows(spark):
    low, high = "0" * 32, "0" * 18 + "E6666666666667"
    spans = [("bad" + low, "1", ERROR, 5), ("bad" + low, "2", OK, 2_000_000_000), ("slow" + low, "1", OK, 1_000_000_001),
             (low, "1", OK, 1_000_000_000), (high, "1", OK, 1), ("", "1", ERROR, 1)]
    logs = [(high,), (high,), ("f" * 32,), (low,), ("",)]
    traces = spark.createDataFrame(spans + spans, "TraceId string, SpanId string, StatusCode string, Duration long")
    records = spark.createDataFrame(logs, "TraceId string")
    kept = kept_traces(traces, records)
    assert {tuple(r) for r in kept.collect()} == {
        ("bad" + low, "failed", 1, 2, 0), ("slow" + low, "slow", 1, 1, 0), (high, "sampled", 10, 1, 2), ("f" * 32, "sampled", 10, 0, 1)}
    assert sorted(r["TraceId"] for r in rows_of_traces(records, kept).collect()) == ["", high, high, "f" * 32]


def test_only_top_level_texts_change():
    line = ' {"a" : "x", "n":0.10, "o":{"a":"x"},"l":["x"], "q\\u0061":"\\"x?", "e":1e400,"z":null,"a":"y"} '
    assert change_texts(line, lambda key, text: text) == line
    assert change_texts(line, lambda key, text: "é" if key in ("a", "qa") else text) == (
        ' {"a" : "\\u00e9", "n":0.10, "o":{"a":"x"},"l":["x"], "q\\u0061":"\\u00e9", "e":1e400,"z":null,"a":"\\u00e9"} ')
    assert change_texts("{}", lambda key, text: "x") == "{}"


def test_pseudonyms_hide_clients_and_queries(spark, odd_dir):
    made_up = {"time_local": "02/Mar/2026:10:00:00 +0000", "remote_addr": "10.0.0.1", "remote_user": "-",  # made up for the test
               "request": "GET /a?q=b HTTP/1.1", "http_referer": "https://shop.example/?s=1", "status": 200}
    df = spark.createDataFrame([("f", 1, json.dumps(made_up)), ("f", 2, "no object"), ("f", 3, None)],
                               "file string, line_no long, line string")
    assert [json.loads(r["line"]) for r in pseudonymise(df, "demo-key").collect()] == [made_up | {
        "remote_addr": "c-468f701056b04b90", "request": "GET /a HTTP/1.1", "http_referer": "https://shop.example/"}]

    stored = spark.read.parquet(f"{odd_dir}/access_lines.parquet")
    before = accepted(parse_access_lines(stored))
    after = accepted(parse_access_lines(pseudonymise(stored, "k")))

    def hashed(address):
        return address if address in (None, "", "-") else "c-" + hashlib.sha256(f"k{address}".encode()).hexdigest()[:16]

    assert sorted((r[0], r[1], str(hashed(r[2]))) for r in before.select("file", "line_no", "attrs.remote_addr").collect()) == sorted(
        (r[0], r[1], str(r[2])) for r in after.select("file", "line_no", "attrs.remote_addr").collect())
    assert after.where("attrs.request LIKE '%?%'").isEmpty()
