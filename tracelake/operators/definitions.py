"""Dashboards and event searches that users define as data (dicts, lists and texts, as read from JSON).

A tile or search names its source: ``source`` is ``trace``, ``log`` or ``metric``;
metrics also need ``metric_type`` and ``metric_name``. A field is a column name
(``Duration``) or an attribute (``SpanAttributes['app.order.id']``). A filter is one of

* ``{"field": ..., "op": ..., "value": ...}`` with one of the operators in ``OPERATORS``;
* ``{"all": [...]}``, ``{"any": [...]}`` or ``{"not": ...}`` of other filters, where
  ``not`` keeps rows that lack the field;
* ``{"sql": ...}``, a predicate in Spark's dialect.

A definition is checked against the table schemas as a whole; whatever is wrong
with it raises ``ValueError`` before any table is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.filters import all_of, any_of, attr, compare, eq, negate, phrase, where, wildcard
from tracelake.functions.scalars import floor_time, numeric_text
from tracelake.operators.charts import AGGS, Series, aggregate, rank_top, union_all
from tracelake.tables import SCHEMAS, TIME_COLUMN, load_source, source_table

# "=" compares text exactly, case included, or numbers; the next four compare numbers, also those stored as text.
OPERATORS = ("=", ">", ">=", "<", "<=", "contains", "starts_with", "wildcard")
SOURCE_KEYS = {"name", "source", "metric_type", "metric_name", "where"}
TILE_KEYS = SOURCE_KEYS | {"series", "every", "group_by", "as_ratio"}
SERIES_KEYS = {"agg", "field", "level", "where", "name"}
SEARCH_KEYS = SOURCE_KEYS | {"fields", "limit"}
CHART_AGGS = tuple(a for a in AGGS if a != "none")
_FIELD = re.compile(r"(\w+)(?:\['([^']+)'\])?")


def _only(definition: Any, known: set[str], what: str) -> None:
    if not isinstance(definition, dict):
        raise ValueError(f"{what} must be an object, not {definition!r}")
    if unknown := sorted(set(definition) - known):
        raise ValueError(f"{what} has unknown keys: {', '.join(unknown)}")


def field_column(schema: T.StructType, field: Any) -> tuple[Column, T.DataType]:
    """Column and type of a field of ``schema``, written as a column name or ``Map['key']``."""
    parts = _FIELD.fullmatch(field) if isinstance(field, str) else None
    if not parts or parts[1] not in schema.names:
        raise ValueError(f"unknown field {field!r}; the source has {', '.join(schema.names)}")
    kind = schema[parts[1]].dataType
    if parts[2] is None:
        return F.col(parts[1]), kind
    if not isinstance(kind, T.MapType):
        raise ValueError(f"{parts[1]} has no attributes, so {field!r} doesn't exist")
    return attr(parts[1], parts[2]), kind.valueType


def filter_column(spark: SparkSession, schema: T.StructType, rule: Any) -> Column:
    """The predicate that a filter describes; no filter matches every row."""
    if rule is None:
        return all_of()
    if not isinstance(rule, dict):
        raise ValueError(f"a filter must be an object, not {rule!r}")
    if set(rule) == {"sql"}:
        try:
            spark.createDataFrame([], schema).where(where(rule["sql"])).schema
        except (AnalysisException, ParseException) as error:
            raise ValueError(f"invalid SQL predicate {rule['sql']!r}: {str(error).splitlines()[0]}") from error
        return where(rule["sql"])
    if set(rule) in ({"all"}, {"any"}):
        kind, parts = next(iter(rule.items()))
        return (all_of if kind == "all" else any_of)(*[filter_column(spark, schema, part) for part in parts])
    if set(rule) == {"not"}:
        return negate(filter_column(spark, schema, rule["not"]))
    if set(rule) != {"field", "op", "value"}:
        raise ValueError(f"a filter needs field, op and value, or one of all, any, not and sql; got {rule!r}")
    column, kind = field_column(schema, rule["field"])
    op, value = rule["op"], rule["value"]
    text, number = isinstance(kind, T.StringType), isinstance(value, (int, float)) and not isinstance(value, bool)
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}; use one of {', '.join(OPERATORS)}")
    if not text and not isinstance(kind, T.NumericType):
        raise ValueError(f"{rule['field']!r} is neither text nor a number; compare it with an SQL predicate")
    if number and op in OPERATORS[:5]:
        return compare(column, op, value, text=text)
    if not text or not isinstance(value, str) or op in OPERATORS[1:5]:
        raise ValueError(f"{rule['field']!r} {op} {value!r} compares unlike types")
    return {"=": eq, "contains": phrase, "wildcard": wildcard, "starts_with": lambda c, v: c.startswith(v)}[op](column, value)


def _source(definition: dict) -> tuple[str, T.StructType]:
    table = source_table(definition.get("source"), definition.get("metric_type"), definition.get("metric_name"))
    return table, SCHEMAS[table]


def _each(spark: SparkSession, root: str, definitions: list[dict], rows_of: Callable[..., DataFrame]) -> DataFrame:
    """Union of all definitions' rows; each is tried on an empty table first, which finds every mistake."""
    for definition in definitions:
        rows_of(spark, definition, lambda d: spark.createDataFrame([], _source(d)[1]))
    return union_all([rows_of(spark, definition, lambda d: load_source(
        spark, root, d["source"], d.get("metric_type"), d.get("metric_name"))) for definition in definitions])


def _series(spark: SparkSession, schema: T.StructType, definition: dict) -> tuple[Series, Series]:
    """The aggregate of one series, and the count of its rows."""
    _only(definition, SERIES_KEYS, "a series")
    agg, field = definition.get("agg"), definition.get("field")
    if agg not in CHART_AGGS:
        raise ValueError(f"unknown aggregate {agg!r}; use one of {', '.join(CHART_AGGS)}")
    name, value, real = definition.get("name", agg), None, False
    if agg != "count":
        value, kind = field_column(schema, field)
        real = isinstance(kind, (T.DoubleType, T.FloatType))
        if agg != "count_distinct" and isinstance(kind, T.StringType):
            value = numeric_text(value)
        elif agg != "count_distinct" and not isinstance(kind, T.NumericType):
            raise ValueError(f"{agg} needs numbers, which {field!r} doesn't hold")
        elif isinstance(kind, T.MapType):
            raise ValueError(f"{agg} needs one attribute of {field!r}, not all of them")
    matches = filter_column(spark, schema, definition["where"]) if "where" in definition else None
    return (Series(agg, value, matches, definition.get("level"), alias=name, skip_nan=real, time_col="TimestampNs"),
            Series("count", where=matches, alias=f"rows of {name}"))


def tile_rows(spark: SparkSession, tile: dict, read: Callable[[dict], DataFrame]) -> DataFrame:
    """One tile as long-form rows of the source that ``read`` returns; see ``run_dashboard``."""
    _only(tile, TILE_KEYS, "a tile")
    table, schema = _source(tile)
    pairs = [_series(spark, schema, s) for s in tile.get("series", ())]
    names = [value.name for value, _ in pairs]
    if not names or len(set(names)) < len(names):
        raise ValueError(f"tile {tile.get('name')!r} needs series with different names")
    if tile.get("as_ratio") and len(names) != 2:
        raise ValueError("a ratio needs exactly two series")
    matches = filter_column(spark, schema, tile.get("where"))
    fields = tile.get("group_by", [])
    groups = [field_column(schema, f)[0].cast("string") for f in ([fields] if isinstance(fields, str) else fields)]
    group = groups[0] if len(groups) == 1 else F.to_json(F.array(*groups)) if groups else F.lit(None).cast("string")
    bucket = floor_time(TIME_COLUMN[table], tile["every"]) if tile.get("every") else F.lit(None).cast("timestamp")
    found = aggregate(read(tile).where(matches), [("bucket_start", bucket), ("group_value", group)], tuple(s for pair in pairs for s in pair))
    values = [(value.name, F.col(f"`{value.name}`"), F.col(f"`{count.name}`")) for value, count in pairs]
    if tile.get("as_ratio"):
        (_, above, n), (_, below, m) = values
        values = [("ratio", F.try_divide(above.cast("double"), below.cast("double")), n + m)]
    entries = F.array(*[F.struct(F.lit(name).alias("series"), value.cast("double").alias("value"), n.alias("n"))
                        for name, value, n in values])
    return (found.select(F.lit(tile["name"]).alias("tile"), "bucket_start", "group_value", F.inline(entries)).where("n > 0")
            .select("tile", "series", "bucket_start", "group_value", "value"))


def run_dashboard(spark: SparkSession, root: str, tiles: list[dict]) -> DataFrame:
    """Compute every tile of a dashboard definition: tile, series, bucket_start, group_value, value.

    A tile has a ``name``, a source, an optional filter ``where``, 1 or more ``series`` and
    optionally ``every`` (bucket width, such as '1 hour'), ``group_by`` (a field or several,
    whose values then form a JSON list) and ``as_ratio`` (the first series divided by the
    second). A series has an aggregate ``agg``, its ``field``, a quantile's ``level``, its own
    ``where`` and a ``name``, which is the aggregate's unless given.

    There is one row per series and group with matching rows. NaN and text that is no number
    count as missing; the value is null if there is nothing else. ``last_value`` is the latest
    value, and the greatest one of equally late ones.
    """
    if not isinstance(tiles, list) or not tiles:
        raise ValueError("a dashboard needs a list of tiles")
    names = [t.get("name") if isinstance(t, dict) else None for t in tiles]
    if None in names or len(set(names)) < len(names):
        raise ValueError("tiles need different names")
    return _each(spark, root, tiles, tile_rows)


def _shown(column: Column, kind: T.DataType) -> Column:
    """A stored value as text: numbers as plain digits, nested values as JSON."""
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        digits = F.regexp_replace(column.try_cast("decimal(38,12)").cast("string"), r"\.?0+$", "")
        return F.when(F.abs(column) < 1e25, digits).otherwise(column.cast("string"))
    if isinstance(kind, (T.MapType, T.ArrayType, T.StructType)):
        return F.to_json(column)
    return column.cast("string")


def search_rows(spark: SparkSession, search: dict, read: Callable[[dict], DataFrame]) -> DataFrame:
    """One search's events of the source that ``read`` returns; see ``run_searches``."""
    _only(search, SEARCH_KEYS, "a search")
    _, schema = _source(search)
    fields = search.get("fields")
    if not isinstance(fields, list) or not fields:
        raise ValueError(f"search {search.get('name')!r} needs a list of fields")
    shown = [part for f in fields for part in (F.lit(f), _shown(*field_column(schema, f)))]
    matches, limit = filter_column(spark, schema, search.get("where")), search.get("limit")
    if limit is not None and (not isinstance(limit, int) or limit < 1):
        raise ValueError("a limit must be a positive whole number")
    found = read(search).where(matches).select(F.lit(search["name"]).alias("search"), F.col("TimestampNs").alias("ts_ns"),
                                              F.create_map(*shown).alias("fields"))
    return found if limit is None else rank_top(found, [F.desc("ts_ns")], limit).drop("rank")


def run_searches(spark: SparkSession, root: str, searches: list[dict]) -> DataFrame:
    """Events that match each search, newest first: search, ts_ns, fields.

    A search has a ``name``, a source, an optional filter ``where``, the ``fields`` to return
    and optionally a ``limit`` (the newest so many events). ``fields`` maps each field as it
    was written to its value as text, null for an absent attribute. Repeated rows return each
    time.
    """
    if not isinstance(searches, list) or not searches:
        raise ValueError("give a list of searches")
    if any(not isinstance(s, dict) or "name" not in s for s in searches):
        raise ValueError("every search needs a name")
    return _each(spark, root, searches, search_rows).orderBy("search", F.desc("ts_ns"))
