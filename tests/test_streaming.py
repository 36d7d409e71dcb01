"""Streams equal their batch counterparts, across micro-batch splits and restarts from checkpoints."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tracelake.functions.filters import any_of, phrase, severity
from tracelake.plans import ingest as PI
from tracelake.plans.streams import otlp_stream_counts
from tracelake.streaming import ingest as SI
from tracelake.streaming import live as LV
from tracelake.streaming.sinks import read_latest, run_all, start_file_sink, start_versioned_sink
from tracelake.tables import SCHEMAS


def split_into_files(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` parquet files, one per write, keeping the stored order.

    The single-partition window is fine here: it only cuts a small test table into files.
    """
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    bounds = [n * i // pieces for i in range(pieces + 1)]
    ranked = ordered.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    for i in range(pieces):
        part = ranked.filter((F.col("_r") >= bounds[i]) & (F.col("_r") < bounds[i + 1])).drop("_i", "_r")
        part.coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_otlp_stream_equals_batch(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="otlp-stream-", dir="/tmp")
    src_dir = tempfile.mkdtemp(prefix="otlp-src-", dir="/tmp")
    split_into_files(spark, spark.read.parquet(f"{odd_dir}/otlp_payloads.parquet"), src_dir, 3)
    for _ in range(2):
        stream = spark.readStream.schema(SCHEMAS["otlp_payloads"]).option("maxFilesPerTrigger", "1").parquet(src_dir)
        run_all(SI.stream_otlp(stream, out, f"{out}/ck"))
    got = {r["signal"]: tuple(r)[1:] for r in otlp_stream_counts(spark, out).collect()}
    want = {r["signal"]: tuple(r)[1:] for r in PI.ingest_otlp_archive(spark, odd_dir).collect()}
    assert got == want


def test_live_tail_equals_batch_filter(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="tail-", dir="/tmp")
    src_dir = tempfile.mkdtemp(prefix="tail-src-", dir="/tmp")
    logs = spark.read.parquet(f"{odd_dir}/otel_logs.parquet")
    split_into_files(spark, logs, src_dir, 3)
    where = any_of(severity("error"), phrase("Body", "exception", ignore_case=True))
    cols = ["Timestamp", "ServiceName", "SeverityText", "Body", "TraceId", "SpanId"]
    stream = spark.readStream.schema(SCHEMAS["otel_logs"]).option("maxFilesPerTrigger", "1").parquet(src_dir)
    run_all([start_file_sink(LV.live_tail(stream, cols, where), f"{out}/t", f"{out}/ck")])
    assert _rows(spark.read.parquet(f"{out}/t"), cols) == _rows(logs.filter(where).select(*cols), cols)


def test_live_timeseries_bounds(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="live-ts-", dir="/tmp")
    src_dir = tempfile.mkdtemp(prefix="live-src-", dir="/tmp")
    logs = spark.read.parquet(f"{odd_dir}/otel_logs.parquet")
    split_into_files(spark, logs, src_dir, 4)
    stream = spark.readStream.schema(SCHEMAS["otel_logs"]).option("maxFilesPerTrigger", "1").parquet(src_dir)
    chart = LV.live_timeseries(stream)
    run_all([start_versioned_sink(chart, f"{out}/c", f"{out}/ck")])
    got = {(r["window_start"], r["ServiceName"]): r["logs"]
           for r in LV.window_totals(read_latest(spark, f"{out}/c", chart.schema,
                                                 ["exact_start", "window_start", "ServiceName"])).collect()}
    # sure rows: at least the largest time stored before them minus ten minutes
    files = sorted(glob.glob(f"{src_dir}/*.parquet"), key=lambda f: (os.path.getmtime(f), f))
    stored = [r for f in files
              for r in spark.read.parquet(f).select("TimestampNs", "ServiceName", "Timestamp").collect()]
    all_rows, sure, top = {}, {}, None
    for r in stored:
        us = int(r["Timestamp"].replace(tzinfo=dt.timezone.utc).timestamp() * 10**6)
        key = (us // 300_000_000, r["ServiceName"])
        all_rows[key] = all_rows.get(key, 0) + 1
        if top is None or r["TimestampNs"] >= top - 600 * 10**9:
            sure[key] = sure.get(key, 0) + 1
        top = r["TimestampNs"] if top is None else max(top, r["TimestampNs"])
    got_keys = {(int(k[0].replace(tzinfo=dt.timezone.utc).timestamp()) // 300, k[1]): v for k, v in got.items()}
    for key, n in all_rows.items():
        assert sure.get(key, 0) <= got_keys.get(key, 0) <= n
