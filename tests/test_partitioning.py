"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows
from tracelake.plans import access, checkout, metrics, services, timeline, traces

QUERIES = [checkout.checkout_dashboard, access.top_request_paths, services.service_latency, metrics.counter_rates,
           traces.trace_summaries, timeline.access_batches, services.slowest_operations]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_for_any_partition_count(spark, small_dir, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = query(spark, small_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = query(spark, small_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(many, one)
