"""Discovery and profiling: what services, span names, attribute keys and metrics exist.

These answer "what can I chart?" before a dashboard is built, and confirm a
load afterwards. All are single aggregations (partial aggregate per task, one
shuffle of small partial states).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.operators.charts import union_all


def service_counts(df: DataFrame) -> DataFrame:
    """Rows per ServiceName, largest first."""
    return df.groupBy("ServiceName").agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "ServiceName")


def span_name_counts(traces: DataFrame, service: str) -> DataFrame:
    """Span names of one service with their counts."""
    return (traces.filter(F.col("ServiceName") == service).groupBy("SpanName")
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "SpanName"))


def trace_overview(traces: DataFrame) -> DataFrame:
    """Spans, distinct services and span names, earliest and latest span time."""
    return traces.agg(F.count(F.lit(1)).alias("total_spans"),
                      F.count_distinct("ServiceName").alias("services"),
                      F.count_distinct("SpanName").alias("span_names"),
                      F.min("Timestamp").alias("earliest"), F.max("Timestamp").alias("latest"))


def attribute_keys(df: DataFrame, map_col: str, source: str | None = None, limit: int | None = 100,
                   where: Column | None = None) -> DataFrame:
    """Distinct keys of a map column with the number of rows holding each, sorted ascending.

    ``limit`` keeps the first keys in code-point order (None keeps all).
    """
    if where is not None:
        df = df.filter(where)
    keys = df.select(F.explode(F.map_keys(F.col(map_col))).alias("key"))
    out = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
    out = out.select(F.lit(source or map_col).alias("source"), "key", "rows")
    if limit is not None:
        out = out.orderBy("key").limit(limit)
    return out


def metric_ranges(metrics: DataFrame, digits: int = 4) -> DataFrame:
    """Per metric: samples (NaN included), min / mean (rounded) / max ignoring NaN, most sampled first."""
    v = F.when(~F.isnan("Value"), F.col("Value"))
    return (metrics.groupBy("MetricName")
            .agg(F.count(F.lit(1)).alias("samples"), F.min(v).alias("min_val"),
                 F.round(F.avg(v), digits).alias("avg_val"), F.max(v).alias("max_val"))
            .orderBy(F.desc("samples"), "MetricName"))


def severity_distribution(logs: DataFrame) -> DataFrame:
    """Log rows per stored SeverityText."""
    return logs.groupBy("SeverityText").agg(F.count(F.lit(1)).alias("cnt"))


def attribute_distribution(df: DataFrame, map_col: str, key: str, where: Column | None = None) -> DataFrame:
    """Rows per value of one map entry (NULL for rows lacking the key)."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(F.col(map_col)[key].alias("value")).agg(F.count(F.lit(1)).alias("cnt"))


def signal_counts(tables: dict[str, tuple[DataFrame, str]], where: Column | None = None) -> DataFrame:
    """Rows, distinct services and time span per table; ``tables`` maps name -> (DataFrame, time column).

    ``where`` (for example a time range or a service) applies to every table;
    tables without matching rows still get a row with 0.
    """
    parts = []
    for name, (df, time_col) in tables.items():
        if where is not None:
            df = df.filter(where)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            F.count_distinct("ServiceName").alias("services"),
                            F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")))
    return union_all(parts)


def series_coverage(df: DataFrame, named_filters: dict[str, Column], time_col: str = "Timestamp") -> DataFrame:
    """Matching rows and time span for each named filter, in one scan; empty filters show up with 0."""
    aggs = []
    for i, (name, pred) in enumerate(named_filters.items()):
        aggs += [F.count_if(pred).alias(f"m{i}"), F.min(F.when(pred, F.col(time_col))).alias(f"f{i}"),
                 F.max(F.when(pred, F.col(time_col))).alias(f"l{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("filter_name"), F.col(f"m{i}").alias("matches"),
                                 F.col(f"f{i}").alias("first_ts"), F.col(f"l{i}").alias("last_ts"))
                        for i, name in enumerate(named_filters)])
    return wide.select(F.inline(entries)).withColumn("empty", F.col("matches") == 0)


def metric_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct (type, MetricName) over metric tables, with point count and smallest unit."""
    parts = [df.groupBy("MetricName").agg(F.count(F.lit(1)).alias("points"), F.min("MetricUnit").alias("unit"))
             .select(F.lit(kind).alias("type"), "MetricName", "points", "unit")
             for kind, df in tables.items()]
    return union_all(parts)


def check_values(df: DataFrame, field: str, wanted: list[str]) -> DataFrame:
    """Whether each wanted value occurs (exact match), its row count, and the closest existing value.

    Candidates are the distinct values with their counts (one aggregation).
    The wanted list is a handful of literals, so each gets its own edit-distance
    column and a ``min(struct(distance, candidate))`` aggregate over the
    candidate table; no join is needed. Ties go to the smaller candidate.
    """
    cands = df.groupBy(F.col(field).alias("cand")).agg(F.count(F.lit(1)).alias("n"))
    cands = cands.filter(F.col("cand").isNotNull())
    aggs = []
    for i, w in enumerate(wanted):
        d = F.levenshtein(F.col("cand"), F.lit(w))
        aggs += [F.max(F.col("cand") == F.lit(w)).alias(f"found{i}"),
                 F.sum(F.when(F.col("cand") == F.lit(w), F.col("n"))).alias(f"rows{i}"),
                 F.min(F.struct(d.alias("d"), F.col("cand").alias("c"))).alias(f"best{i}")]
    wide = cands.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(w).alias("wanted"),
                                 F.coalesce(F.col(f"found{i}"), F.lit(False)).alias("found"),
                                 F.coalesce(F.col(f"rows{i}"), F.lit(0)).cast("long").alias("rows"),
                                 F.col(f"best{i}")["c"].alias("closest"),
                                 F.col(f"best{i}")["d"].cast("int").alias("distance"))
                        for i, w in enumerate(wanted)])
    return wide.select(F.inline(entries))
