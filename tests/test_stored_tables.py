"""Stored signal tables: pruned reads and merges, restarts between writes, payload folders, order statistics."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tracelake.operators.ranking import order_statistics
from tracelake.plans import timeline as PT
from tracelake.plans.ingest import load_otlp_archive
from tracelake.plans.streams import otlp_stream_counts
from tracelake.streaming import ingest as SI
from tracelake.streaming.sinks import run_all, start_table_sinks
from tracelake.tables import SCHEMAS, read_table


def scan_filters(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line]


def test_restart_between_two_writes_gives_no_repeats(spark, tiny_dir, tmp_path):
    payloads = read_table(spark, tiny_dir, "otlp_payloads")
    payloads.repartition(2).write.parquet(f"{tmp_path}/lines")
    stops = ["otel_logs", "otel_metrics_sum"]

    def tables(parsed):
        """Stops the job twice after some tables of a batch have been written."""
        for name, rows in SI.otlp_tables(parsed).items():
            if stops and stops[0] == name:
                stops.pop(0)
                raise RuntimeError("stopped for the test")
            yield name, rows

    class Written:
        def __init__(self, parsed):
            self.items = lambda: tables(parsed)

    for attempt in range(3):
        stream = (spark.readStream.schema(SCHEMAS["otlp_payloads"]).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/lines"))
        query = start_table_sinks(stream, SI.O.parse_all_signals, Written, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        if attempt < 2:
            with pytest.raises(Exception, match="stopped for the test"):
                query.awaitTermination()
        else:
            run_all([query])
    streamed = sorted(map(tuple, otlp_stream_counts(spark, f"{tmp_path}/out").collect()))
    assert streamed == sorted(map(tuple, load_otlp_archive(payloads, f"{tmp_path}/batch").collect()))


def test_payload_folders_hold_what_was_returned(spark, tiny_dir, tmp_path):
    for write, name in ((PT.write_payloads_by_endpoint, "routed"), (PT.rebase_recording, "rebased")):
        returned = write(spark, tiny_dir, out=f"{tmp_path}/{name}")
        endpoint = F.when(F.col("signal") == "nginx", "logs").otherwise(F.col("signal"))
        written = spark.read.text(f"{tmp_path}/{name}").select("endpoint", "value")
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, returned.select(endpoint, "payload").collect()))
    assert {r["endpoint"] for r in written.collect()} == {"traces", "logs", "metrics"}


def test_order_statistics_equal_sorting(spark):
    rng = random.Random(3)
    values = [rng.randrange(-10 ** 18, 4 * 10 ** 18) for _ in range(300)] + [7] * 200 + [-2 ** 62, 2 ** 62]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v long")
    places = [0, 1, 100, 250, 400, len(values) - 1]
    assert order_statistics(df, "v", lambda n: [p for p in places if p < n]) == [sorted(values)[p] for p in places]
    assert order_statistics(df.where("v IS NULL"), "v", lambda n: [0]) == []
