"""Physical-plan properties: filters reach the Parquet scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

import pytest

from tracelake.plans import access, checkout, discovery, errors, metrics, services, system, traces

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tile_filters_are_pushed_and_columns_pruned(spark, small_dir):
    plan = plan_of(checkout.checkout_latency_percentiles(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ServiceName), IsNotNull(SpanName), EqualTo(ServiceName,checkout)" in plan
    assert "SpanAttributes" not in plan and "Events" not in plan
    plan = plan_of(access.top_request_paths(spark, small_dir))
    assert "EqualTo(ServiceName,nginx-demo)" in plan and "TakeOrderedAndProject" in plan


def test_multi_series_tile_scans_once_for_counts(spark, small_dir):
    plan = plan_of(services.multi_series_tile(spark, small_dir))
    # One scan for the three counts. The quantile reads its own rows twice: to count them by bin, then to rank
    # the values of the wanted bin. Its filter reaches both of those scans.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    assert sum("EqualTo(ServiceName,frontend)" in line for line in scans) == 2


@pytest.mark.parametrize("query", [
    access.access_log_dashboard, access.top_client_ips, checkout.checkout_dashboard, system.system_metrics_dashboard,
    discovery.attribute_keys, discovery.check_values, errors.exception_counts, errors.recent_error_logs,
    metrics.last_value_per_series, metrics.delta_counter_totals, services.service_dashboard,
    services.format_display_values, traces.trace_logs_rollup, traces.log_pattern_templates,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_frequent_items_come_from_one_scan_in_the_jvm(spark, small_dir):
    plan = plan_of(access.approx_top_paths(spark, small_dir))
    assert plan.count("FileScan parquet") == 1 and "approx_top_k" in plan
    assert "ExistingRDD" not in plan and not any(node in plan for node in PYTHON_NODES)


def test_increases_read_each_series_once_without_joining_it_to_itself(spark, small_dir):
    plan = plan_of(metrics.counter_rates(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    # One scan for the points and one for the last point of each day; no checkpoint of either.
    assert len(scans) == 2 and "ExistingRDD" not in plan


def test_error_dashboard_leaves_recent_logs_in_a_view(spark, small_dir):
    errors.error_dashboard(spark, small_dir)
    found = [tuple(r) for r in spark.table("recent_error_logs").collect()]
    assert found and sorted(found, key=str) == sorted(map(tuple, errors.recent_error_logs(spark, small_dir).collect()), key=str)
