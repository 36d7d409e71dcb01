"""Chart aggregation: series, KPI tiles, time series, tables, top-k and long form.

A chart tile holds 1-5 *series*. Each series is one aggregate (count, sum,
avg, min, max, count_distinct, last_value, quantile, any, none) of one field,
with its own filter. All series of a tile are computed in **one scan and one
aggregation**: every filter becomes a conditional inside the aggregate
(``count_if(pred)``, ``avg(when(pred, v))``), so Spark runs a single partial
aggregate per task, one shuffle of (bucket, keys) partial states and a final
aggregate. Empty buckets are omitted; a count with no matching rows is 0 and
other aggregates are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.scalars import floor_time

AGGS = ("count", "sum", "avg", "min", "max", "count_distinct", "last_value", "quantile", "any", "none")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


@dataclass
class Series:
    """One chart series: ``agg`` of ``field`` over rows matching ``where``.

    ``level`` is the quantile level (0-1) for ``quantile``. ``approx`` switches
    quantile and count_distinct to their sketch versions for very large groups.
    ``skip_nan`` treats NaN values like NULL (metric gauges). For ``none`` pass an
    aggregate Column as ``field``.
    """

    agg: str
    field: Any = None
    where: Column | None = None
    level: float | None = None
    alias: str | None = None
    approx: bool = False
    skip_nan: bool = False
    time_col: str = "Timestamp"

    def __post_init__(self):
        if self.agg not in AGGS:
            raise ValueError(f"aggregate must be one of {AGGS}")
        if self.agg == "quantile" and (self.level is None or not 0 <= self.level <= 1):
            raise ValueError("quantile needs a level between 0 and 1")
        if self.agg != "count" and self.field is None:
            raise ValueError(f"{self.agg} needs a field")

    @property
    def name(self) -> str:
        if self.alias:
            return self.alias
        field = self.field if isinstance(self.field, str) else "value"
        return f"{self.agg}_{field}" if self.agg != "count" else "count"

    def column(self) -> Column:
        cond = self.where
        if self.agg == "count":
            return (F.count_if(cond) if cond is not None else F.count(F.lit(1))).alias(self.name)
        if self.agg == "none":
            if not isinstance(self.field, Column):
                raise ValueError("none needs an aggregate Column as field")
            return self.field.alias(self.name)
        v = _c(self.field)
        if self.skip_nan:
            v = F.when(~F.isnan(v), v)
        if cond is not None:
            v = F.when(cond, v)
        if self.agg == "sum":
            out = F.sum(v)
        elif self.agg == "avg":
            out = F.avg(v)
        elif self.agg == "min" or self.agg == "any":
            out = F.min(v)
        elif self.agg == "max":
            out = F.max(v)
        elif self.agg == "count_distinct":
            out = F.approx_count_distinct(v) if self.approx else F.count_distinct(v)
        elif self.agg == "quantile":
            out = (F.percentile_approx(v, self.level, 10000) if self.approx
                   else F.percentile(v, F.lit(self.level)))
        else:  # last_value: most recent non-null value, larger value on a time tie
            out = F.max(F.when(v.isNotNull(), F.struct(F.col(self.time_col).alias("t"), v.alias("v"))))["v"]
        return out.alias(self.name)


def _ratio(names: list[str]) -> Column:
    if len(names) != 2:
        raise ValueError("a ratio needs exactly two series")
    return F.try_divide(F.col(names[0]).cast("double"), F.col(names[1]).cast("double"))


def _prefilter(df: DataFrame, series: tuple[Series, ...]) -> tuple[DataFrame, tuple[Series, ...]]:
    """A lone filtered series filters the rows first, so buckets without matches are omitted."""
    if len(series) == 1 and series[0].where is not None:
        s = series[0]
        return df.filter(s.where), (Series(s.agg, s.field, None, s.level, s.name, s.approx, s.skip_nan,
                                           s.time_col),)
    return df, series


def _is_exact_quantile(s: Series) -> bool:
    return s.agg == "quantile" and not s.approx


def aggregate(df: DataFrame, keys: list[tuple[str, Column]], series: tuple[Series, ...]) -> DataFrame:
    """Group by ``keys`` (name, expression) and compute every series.

    Plain series share one aggregation. Exact quantiles go through
    ``exact_quantiles`` (bounded groups in-task, larger groups by global rank)
    and are joined back on the group keys, NULL keys included.
    """
    from tracelake.operators.quantiles import exact_quantiles, null_safe_join

    names = [n for n, _ in keys]
    data = df
    for n, c in keys:
        data = data.withColumn(n, c)
    plain = [s for s in series if not _is_exact_quantile(s)]
    base_cols = [s.column() for s in plain] or [F.count(F.lit(1)).alias("_rows")]
    out = data.groupBy(*names).agg(*base_cols) if names else data.agg(*base_cols)
    groups: dict[tuple, list[Series]] = {}
    for s in series:
        if _is_exact_quantile(s):
            groups.setdefault((repr(s.field), repr(s.where), s.skip_nan), []).append(s)
    for members in groups.values():
        first = members[0]
        part = data.filter(first.where) if first.where is not None else data
        v = F.col(first.field) if isinstance(first.field, str) else first.field
        if first.skip_nan:
            v = F.when(~F.isnan(v), v)
        q = exact_quantiles(part, names, v, {m.name: m.level for m in members})
        out = null_safe_join(out, q, names) if names else combine_one_row(out, q)
    return out.select(*names, *[s.name for s in series])


def kpi(df: DataFrame, *series: Series, as_ratio: bool = False) -> DataFrame:
    """One-row tile: the series aggregated over all rows."""
    out = aggregate(df, [], series)
    if as_ratio:
        out = out.select(_ratio([s.name for s in series]).alias("ratio"))
    return out


def timeseries(df: DataFrame, *series: Series, every="1 hour", group_by=(), time_col: str = "Timestamp",
               as_ratio: bool = False, top_groups: int | None = None) -> DataFrame:
    """Series per epoch-aligned UTC bucket (``bucket_start``) and optional group keys.

    ``top_groups=k`` keeps only the k groups with most rows over the whole range
    (ties by key ascending): a small top-k table joined back with a broadcast
    semi join of at most k rows.
    """
    df, series = _prefilter(df, series)
    if top_groups is not None:
        top = top_k(df, [*group_by], Series("count", alias="_n"), top_groups).select(*group_by)
        top = top.select(*[F.col(k).alias(f"_top_{k}") for k in group_by])
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_top_{k}")) for k in group_by])
        df = df.join(F.broadcast(top), on=same, how="left_semi")
    keys = [("bucket_start", floor_time(time_col, every))] + [(k, F.col(k)) for k in group_by]
    out = aggregate(df, keys, series)
    if as_ratio:
        names = [s.name for s in series]
        out = out.select("bucket_start", *[k for k in group_by], _ratio(names).alias("ratio"))
    return out


def table(df: DataFrame, *series: Series, group_by, order: str = "desc", as_ratio: bool = False) -> DataFrame:
    """Series per group, sorted by the first series (descending by default), ties by the keys."""
    df, series = _prefilter(df, series)
    keys = list(group_by)
    out = aggregate(df, [(k, F.col(k)) for k in keys], series)
    sort_col = series[0].name
    if as_ratio:
        out = out.select(*keys, _ratio([s.name for s in series]).alias("ratio"))
        sort_col = "ratio"
    first = F.col(sort_col).desc_nulls_last() if order == "desc" else F.col(sort_col).asc_nulls_last()
    return out.orderBy(first, *[F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys])


def top_k(df: DataFrame, group_by, series: Series, k: int, *more: Series, rank_col: str | None = None,
          descending: bool = True) -> DataFrame:
    """The k groups with the largest (or smallest) ``series``, ties by keys ascending.

    The aggregate is a normal partial/final aggregation; the top k is a
    ``TakeOrderedAndProject`` that keeps only k rows per task. The optional
    1-based rank is numbered over those k rows only.
    """
    keys = list(group_by)
    agg = df.groupBy(*keys).agg(series.column(), *[s.column() for s in more])
    first = F.col(series.name).desc() if descending else F.col(series.name).asc()
    order = [first, *[F.col(x).asc_nulls_last() for x in keys]]
    out = agg.orderBy(*order).limit(k)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return out


def rank_top(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top k rows of ``df`` by ``order`` with a 1-based rank (k is small; it is the feature)."""
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def to_long(df: DataFrame, tile: str, values: list[str], bucket: str | None = None,
            group: Column | str | None = None, series_names: dict[str, str] | None = None,
            series_col: Column | None = None) -> DataFrame:
    """Reshape a tile into long rows: tile, series, bucket_start, group_value, value (double)."""
    b = F.col(bucket) if bucket else F.lit(None).cast("timestamp")
    g = _c(group).cast("string") if group is not None else F.lit(None).cast("string")
    names = series_names or {}
    entries = F.array(*[F.struct(F.lit(names.get(v, v)).alias("series"), F.col(v).cast("double").alias("value"))
                        for v in values])
    extra = [series_col.alias("_series_override")] if series_col is not None else []
    out = df.select(F.lit(tile).alias("tile"), b.alias("bucket_start"), g.alias("group_value"), *extra,
                    F.inline(entries))
    if series_col is not None:
        out = out.withColumn("series", F.col("_series_override"))
    return out.select("tile", "series", "bucket_start", "group_value", "value")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Place several one-row aggregates (with distinct column names) side by side in one row.

    Done as a UNION ALL of NULL-padded rows and one global aggregate, so no join is needed.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    padded = [frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in fields]) for frame in frames]
    return union_all(padded).agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])
