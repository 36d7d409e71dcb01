"""A dashboard and event searches of the shop, defined as data and run by ``tracelake.operators.definitions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators.definitions import run_dashboard, run_searches
from tracelake.plans.common import CACHE_MEMORY, CHECKOUT_SERVICE, HOUR, PROXY_SERVICE, STATUS_ERROR

FAILED = {"field": "StatusCode", "op": "=", "value": STATUS_ERROR}
SLOW = {"field": "Duration", "op": ">", "value": 100_000_000}

SHOP_DASHBOARD = [
    {"name": "slow_spans", "source": "trace", "where": SLOW, "group_by": "ServiceName",
     "series": [{"agg": agg, "field": "Duration"} for agg in ("min", "max", "last_value")]},
    {"name": "error_share", "source": "trace", "every": HOUR, "as_ratio": True,
     "series": [{"agg": "count", "where": FAILED, "name": "failed"}, {"agg": "count"}]},
    {"name": "cache_memory", "source": "metric", "metric_type": "gauge", "metric_name": CACHE_MEMORY, "every": HOUR,
     "series": [{"agg": "last_value", "field": "Value"}]},
    {"name": "orders", "source": "metric", "metric_type": "sum", "metric_name": "app.orders.placed",
     "group_by": "Attributes['outcome']", "series": [{"agg": "sum", "field": "Value"}]},
    {"name": "severe_traces", "source": "log", "where": {"sql": "SeverityNumber >= 17 AND TraceId <> ''"}, "every": HOUR,
     "series": [{"agg": "count_distinct", "field": "TraceId"}]},
]

SHOP_SEARCHES = [
    {"name": "failed_orders", "source": "trace",
     "where": {"all": [{"field": "ServiceName", "op": "=", "value": CHECKOUT_SERVICE}, FAILED, SLOW]},
     "fields": ["SpanName", "Duration", "SpanAttributes['app.order.id']"]},
    {"name": "broken_pages", "source": "log",
     "where": {"all": [{"field": "ServiceName", "op": "=", "value": PROXY_SERVICE},
                       {"field": "LogAttributes['status']", "op": "starts_with", "value": "5"},
                       {"not": {"field": "LogAttributes['http_user_agent']", "op": "contains", "value": "crawler"}}]},
     "fields": ["LogAttributes['remote_addr']", "LogAttributes['request']"]},
]


def run_dashboard_definition(spark: SparkSession, root: str, tiles: list[dict] = SHOP_DASHBOARD) -> DataFrame:
    """Chart data of a dashboard that is defined as data."""
    return run_dashboard(spark, root, tiles)


def event_search(spark: SparkSession, root: str, searches: list[dict] = SHOP_SEARCHES) -> DataFrame:
    """All events that match searches defined as data, newest first."""
    return run_searches(spark, root, searches)
