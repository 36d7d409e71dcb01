"""The hourly metric rollup and the tables of the legacy migration."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tracelake.plans.analysis import hourly_rollup, rollup_metrics_hourly, write_rollup
from tracelake.sources.legacy import as_signal_rows, migrate_legacy
from tracelake.tables import SCHEMAS, read_table


def test_rollup_keeps_hourly_sums_and_counts(spark, odd_dir):
    rollup = rollup_metrics_hourly(spark, odd_dir)
    for kind in ("gauge", "sum"):
        raw = read_table(spark, odd_dir, f"otel_metrics_{kind}").where("NOT isnan(Value)")
        want = {tuple(r)[:2]: tuple(r)[2:] for r in raw.groupBy("MetricName", F.date_trunc("hour", "TimeUnix")).agg(
            F.sum("Value"), F.count("*")).collect()}
        got = {tuple(r)[:2]: tuple(r)[2:] for r in rollup.where((F.col("metric_type") == kind) & (F.col("points") > 0))
               .groupBy("MetricName", "bucket_start").agg(F.sum("sum_value"), F.sum("points")).collect()}
        assert set(got) == set(want)
        for k in want:
            assert got[k] == pytest.approx(want[k])


def test_rollup_run_again_replaces_its_hours_only(spark):
    def points(*rows):
        return hourly_rollup(spark.createDataFrame(rows, "t string, Value double, TimestampNs long").select(
            F.to_timestamp("t").alias("TimeUnix"), "Value", "TimestampNs", F.lit("m").alias("MetricName"),
            F.lit("s").alias("ServiceName"), F.lit("1").alias("MetricUnit"),
            F.create_map(F.lit("b"), F.lit("1"), F.lit("a"), F.lit("2")).alias("Attributes"),
            F.create_map(F.lit("h"), F.lit("1")).alias("ResourceAttributes")), "gauge")

    path = tempfile.mkdtemp(prefix="rollup-", dir="/tmp") + "/hourly"
    nan = float("nan")
    write_rollup(points(("2026-03-02 10:10:00", 4.0, 1), ("2026-03-02 11:10:00", nan, 2)), path)
    write_rollup(points(("2026-03-02 10:10:00", 4.0, 3), ("2026-03-02 10:20:00", 6.0, 3), ("2026-03-02 10:30:00", nan, 4)), path)
    rows = spark.read.parquet(path).orderBy("hour").select("hour", "points", "min_value", "sum_value", "last_value").collect()
    assert [tuple(r) for r in rows] == [(10, 2, 4.0, 10.0, 6.0), (11, 0, None, None, None)]


def test_migrated_rows_fill_the_tables(spark, odd_dir):
    legacy = read_table(spark, odd_dir, "log_stream")
    migrated = migrate_legacy(legacy)
    for table, kind in (("otel_traces", "span"), ("otel_logs", "log")):
        rows = as_signal_rows(migrated, table)
        assert rows.columns == SCHEMAS[table].fieldNames()
        assert rows.count() == legacy.where(F.col("type") == kind).count()
        assert rows.where("TimestampNs IS NULL OR TraceId IS NULL OR ResourceAttributes IS NULL").isEmpty()
        assert rows.where(F.col("TimestampNs") != F.unix_micros("Timestamp") * 1000).isEmpty()
