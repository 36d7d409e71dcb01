"""Dashboards and searches defined as data: their rows, and the definitions that are refused."""

import copy
import datetime as dt

import pytest

from tracelake.operators.definitions import run_dashboard, run_searches
from tracelake.plans.definitions import SHOP_DASHBOARD, SHOP_SEARCHES
from tracelake.tables import SCHEMAS

NANOSECOND = 1_000_000_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up spans and gauge points; amounts are text, and some are no numbers."""
    root = tmp_path_factory.mktemp("defined")

    def write(table, rows):
        schema = SCHEMAS[table]
        spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema).write.parquet(f"{root}/{table}")

    def moment(minutes):
        return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)

    amounts = ["5", "7.5", "-", None, "1e3"]
    write("otel_traces", [
        {"Timestamp": moment(25 * i), "TimestampNs": 25 * 60 * i * NANOSECOND, "ServiceName": "shop" if i % 2 else None,
         "SpanName": f"Step{i}", "Duration": 10 * i, "StatusCode": "STATUS_CODE_OK",
         "SpanAttributes": {"amount": a} if a else {"other": "x"}} for i, a in enumerate(amounts)])
    write("otel_metrics_gauge", [
        {"TimeUnix": moment(i), "TimestampNs": i, "MetricName": "load", "Value": v, "ServiceName": "shop", "Attributes": {}}
        for i, v in enumerate([0.25, float("nan"), 1e10, 0.5])] + [
        {"TimeUnix": moment(90), "TimestampNs": 9, "MetricName": "load", "Value": float("nan"), "Attributes": {}}])
    return str(root)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_attributes_stored_as_text_are_read_as_numbers(spark, folder):
    series = [{"agg": a, "field": "SpanAttributes['amount']"} for a in ("sum", "min", "any", "count_distinct")]
    found = run_dashboard(spark, folder, [{"name": "amounts", "source": "trace", "series": [*series, {"agg": "count"}]}])
    assert {r["series"]: r["value"] for r in found.collect()} == {
        "sum": 12.5, "min": 5.0, "any": 5.0, "count_distinct": 4.0, "count": 5.0}


def test_series_without_matching_rows_are_left_out(spark, folder):
    def duration(op, value, name):
        return {"agg": "max", "field": "Duration", "name": name, "where": {"field": "Duration", "op": op, "value": value}}

    tile = {"name": "t", "source": "trace", "every": "1 hour", "series": [duration("<", 20, "short"), duration(">", 30, "long")]}
    found = run_dashboard(spark, folder, [tile]).collect()
    assert sorted((r["series"], r["bucket_start"].hour, r["value"]) for r in found) == [("long", 1, 40.0), ("short", 0, 10.0)]


def test_missing_groups_and_nan_values(spark, folder):
    found = run_dashboard(spark, folder, [
        {"name": "spans", "source": "trace", "group_by": ["ServiceName"], "series": [{"agg": "count"}]},
        {"name": "load", "source": "metric", "metric_type": "gauge", "metric_name": "load", "every": "1 hour",
         "series": [{"agg": "last_value", "field": "Value"}, {"agg": "quantile", "level": 0.5, "field": "Value"}]}])
    got = {(r["tile"], r["series"], r["group_value"] or (r["bucket_start"] and r["bucket_start"].hour)): r["value"]
           for r in found.collect()}
    assert got == {("spans", "count", None): 3.0, ("spans", "count", "shop"): 2.0, ("load", "last_value", 0): 0.5,
                   ("load", "quantile", 0): 0.5, ("load", "last_value", 1): None, ("load", "quantile", 1): None}


def test_search_shows_values_as_plain_text_and_limits_to_the_newest(spark, folder):
    load = {"name": "load", "source": "metric", "metric_type": "gauge", "metric_name": "load", "fields": ["Value", "Attributes"]}
    shown = [r["fields"]["Value"] for r in run_searches(spark, folder, [load]).collect()]
    assert shown == ["NaN", "0.5", "10000000000", "NaN", "0.25"]
    newest = run_searches(spark, folder, [{**load, "limit": 2}, {"name": "a", "source": "trace", "limit": 1, "fields": ["SpanName"]}])
    assert [(r["search"], r["ts_ns"]) for r in newest.collect()] == [("a", 6000 * NANOSECOND), ("load", 9), ("load", 3)]


def changed(definitions, name, **values):
    out = copy.deepcopy(definitions)
    next(d for d in out if d["name"] == name).update(values)
    return out


@pytest.mark.parametrize("name, values, message", [
    ("slow_spans", {"source": "span"}, "unknown source"),
    ("cache_memory", {"metric_type": "counter"}, "metric_type"),
    ("cache_memory", {"metric_name": None}, "metric_name"),
    ("slow_spans", {"group_by": "Service"}, "unknown field 'Service'"),
    ("slow_spans", {"group_by": "ServiceName['x']"}, "no attributes"),
    ("slow_spans", {"series": [{"agg": "median", "field": "Duration"}]}, "unknown aggregate 'median'"),
    ("slow_spans", {"series": [{"agg": "max"}]}, "unknown field None"),
    ("slow_spans", {"series": [{"agg": "max", "field": "Events"}]}, "needs numbers"),
    ("slow_spans", {"series": [{"agg": "quantile", "field": "Duration"}]}, "level"),
    ("slow_spans", {"series": [{"agg": "count"}, {"agg": "count"}]}, "different names"),
    ("slow_spans", {"series": []}, "needs series"),
    ("slow_spans", {"where": {"field": "Duration", "op": "~", "value": 1}}, "unknown operator"),
    ("slow_spans", {"where": {"field": "Duration", "op": ">", "value": "long"}}, "unlike types"),
    ("slow_spans", {"where": {"any": [{"field": "Nothing", "op": "=", "value": 1}]}}, "unknown field"),
    ("severe_traces", {"where": {"sql": "Severity >= 17"}}, "invalid SQL"),
    ("severe_traces", {"where": {"sql": "SeverityNumber >="}}, "invalid SQL"),
    ("severe_traces", {"filter": {}}, "unknown keys: filter"),
    ("error_share", {"series": [{"agg": "count"}]}, "exactly two"),
    ("orders", {"every": "often"}, "bucket width"),
])
def test_invalid_dashboards_are_refused_before_anything_is_read(spark, name, values, message):
    with pytest.raises(ValueError, match=message):
        run_dashboard(spark, "/does/not/exist", changed(SHOP_DASHBOARD, name, **values))


@pytest.mark.parametrize("values, message", [
    ({"source": "event"}, "unknown source"), ({"fields": ["Span"]}, "unknown field"), ({"fields": []}, "list of fields"),
    ({"limit": 0}, "limit"), ({"where": {"field": "SpanName"}}, "field, op and value")])
def test_invalid_searches_are_refused_before_anything_is_read(spark, values, message):
    with pytest.raises(ValueError, match=message):
        run_searches(spark, "/does/not/exist", changed(SHOP_SEARCHES, "broken_pages", **values))
