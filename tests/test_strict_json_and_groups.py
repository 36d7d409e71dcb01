"""Invalid JSON lines, repeated keys, number text, and chart keys that are null or already exist."""

import datetime as dt

from pyspark.sql import functions as F

from tracelake.operators.charts import Series, timeseries
from tracelake.operators.metrics import metric_series
from tracelake.operators.ranking import global_rank
from tracelake.operators.sketches import distinct_sketch_estimate
from tracelake.sources.access_log import access_to_logs, parse_access_lines
from tracelake.sources.otlp import parse_all_signals, parse_payloads
from tracelake.streaming.ingest import stream_access_log
from tracelake.tables import SCHEMAS

TIME = '"time_local": "02/Mar/2026:10:00:00 +0000"'


# Lines made up for the test, most of them broken on purpose.
LINES = {
    "{%s}" % TIME: True,
    '  {%s, "host": ":8080"}  ' % TIME: True,
    '{%s, "text": "say \\"7\\", 8: 9"}' % TIME: True,
    '{%s, "n": {"b": 0.10}, "l": [1, "2"]}' % TIME: True,
    "{%s} trailing" % TIME: False,
    "{%s}] trailing" % TIME: False,
    '{%s}, {"text_end": "x"}' % TIME: False,
    "{%s}{%s}" % (TIME, TIME): False,
    "{%s},{%s}" % (TIME, TIME): False,
    '{%s, "v": NaN}' % TIME: False,
    '{%s, "v": 01}' % TIME: False,
    '{%s, "v": 1.2.3}' % TIME: False,
    ("{%s}" % TIME).replace('"', "'"): False,
    "[{%s}]" % TIME: False,
    "{%s" % TIME: False,
    "7": False,
    "null": False,
}


def test_only_one_complete_object_is_accepted(spark):
    parsed = parse_access_lines(spark.createDataFrame([(x,) for x in LINES], "line string"))
    assert {r["line"]: r["reason"] is None for r in parsed.collect()} == LINES


def test_payloads_with_text_behind_the_object_are_rejected(spark):
    good = '{"resourceLogs": []}'
    texts = {good: True, good + "] x": False, good + " x": False, '{"resourceLogs": 1}': False, '{"resourceSpans": []}': False}
    df = spark.createDataFrame([("a", "logs.json", i, t) for i, t in enumerate(texts)], SCHEMAS["otlp_payloads"])
    for parsed in (parse_payloads(df, "logs"), parse_all_signals(df)):
        assert {r["payload"]: r["reason"] is None for r in parsed.collect()} == texts


def test_last_repeated_key_wins_and_numbers_keep_their_text(spark):
    line = ('{%s, "a": 1, "a": 2, "request_time": 0.10, "big": 1e5, "text": "b: 0.50, c", "host": ":8080", "neg": -1.0,'
            ' "in": {"b": 0.5, "c": "1"}, "list": [1, "2"], "brace": "{7", "flag": true, "none": null}' % TIME)
    rows = access_to_logs(parse_access_lines(spark.createDataFrame([(line,)], "line string"))).collect()
    found = rows[0]["LogAttributes"]
    assert found == {"time_local": "02/Mar/2026:10:00:00 +0000", "a": "2", "request_time": "0.10", "big": "1e5",
                     "text": "b: 0.50, c", "host": ":8080", "neg": "-1.0", "in": '{"b":0.5,"c":"1"}', "list": '[1,"2"]',
                     "brace": "{7", "flag": "true", "none": "", "source": "nginx-demo"}


def test_lines_are_parsed_once_whatever_uses_them(spark):
    df = spark.createDataFrame([("f", 1, "{%s}" % TIME)], SCHEMAS["access_lines"])
    plan = access_to_logs(parse_access_lines(df))._jdf.queryExecution().optimizedPlan().toString()
    # Once for the line and once with its numbers in quotes.
    assert plan.count("from_json") + plan.count("jsontostructs") == 2


def test_time_bucket_replaces_a_column_of_that_name_and_null_groups_stay(spark):
    hour = dt.datetime(2026, 3, 2, 10)
    rows = [(hour + dt.timedelta(minutes=i), None if i < 6 else "b", hour - dt.timedelta(days=9)) for i in range(8)]
    df = spark.createDataFrame(rows, "Timestamp timestamp, ServiceName string, bucket_start timestamp")
    found = timeseries(df, Series("count", alias="n"), group_by=["ServiceName"], top_groups=1).collect()
    assert [tuple(r) for r in found] == [(hour, None, 6)]


def test_delta_points_are_not_differenced_again(spark):
    hour = dt.datetime(2026, 3, 2, 10)
    rows = [("orders", "s", hour + dt.timedelta(minutes=i), i * 60 * 10**9, float(v), t) for t, values in
            ((1, (5, 7, 2)), (2, (100, 130, 10))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "MetricName string, ServiceName string, TimeUnix timestamp, TimestampNs long, "
                                     "Value double, AggregationTemporality int")
    for column in ("Attributes", "ResourceAttributes"):
        df = df.withColumn(column, F.create_map(F.lit("t"), F.col("AggregationTemporality").cast("string")))
    assert metric_series(df, "orders", agg="sum", shape="kpi", delta=True).first()["value"] == 14 + 30 + 10


def test_equal_sort_keys_are_spread_over_tasks(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(7).alias("k"))
    ranked = global_rank(df, ["k"], num_partitions=8)
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 6_000 and ranked.select("seq").distinct().count() == 20_000


def test_distinct_count_includes_the_empty_text(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x string")
    assert df.agg(distinct_sketch_estimate("x")).first()[0] == 3
