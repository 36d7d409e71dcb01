"""Chart filter predicates as Spark Columns.

Dashboard filters are small boolean expressions: exact matches, severity
tests, phrases, numeric comparisons, ``*`` wildcards, attribute lookups and
AND / OR / NOT. Each is a plain Column, so Catalyst can push equality and
prefix tests down to the Parquet scan. Python's ``~``, ``&`` and ``|`` already
have the precedence of NOT, AND, OR; ``negate`` differs from ``~`` in keeping
rows where the tested field is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.scalars import numeric_text, utc_date


def _c(field) -> Column:
    return F.col(field) if isinstance(field, str) else field


def attr(map_col, key: str) -> Column:
    """Value of ``key`` in a string map column (keys may contain dots); NULL when absent."""
    return _c(map_col)[key]


def eq(field, value) -> Column:
    """Exact, case-sensitive match."""
    return _c(field) == F.lit(value)


def isin(field, values) -> Column:
    """Exact match against any of ``values``."""
    return _c(field).isin(list(values))


def severity(level: str, field="SeverityText") -> Column:
    """Severity test ignoring case, without trimming: 'ERROR' and 'error' match 'error', 'ERR' doesn't."""
    return F.lower(_c(field)) == F.lit(level.lower())


def phrase(field, text: str, ignore_case: bool = False) -> Column:
    """Substring search in free text."""
    if ignore_case:
        return F.lower(_c(field)).contains(text.lower())
    return _c(field).contains(text)


def compare(field, op: str, n, text: bool = False) -> Column:
    """Numeric comparison (``>``, ``>=``, ``<``, ``<=``, ``=``).

    With ``text=True`` the field holds numbers as text (attribute values): it is
    read as a number, and non-numbers such as '-' or '' give NULL, so no match.
    """
    c = _c(field)
    value = numeric_text(c) if text else c
    ops = {">": value > n, ">=": value >= n, "<": value < n, "<=": value <= n, "=": value == n}
    if op not in ops:
        raise ValueError(f"unsupported comparison {op!r}")
    return ops[op]


def wildcard(field, pattern: str) -> Column:
    """``*`` matches any run of characters, everything else is literal and case-sensitive.

    A trailing-only ``*`` becomes ``startswith`` (pushed down to Parquet); other
    patterns become an escaped ``LIKE``.
    """
    c = _c(field)
    if "*" not in pattern:
        return c == F.lit(pattern)
    if pattern.endswith("*") and "*" not in pattern[:-1]:
        return c.startswith(pattern[:-1])
    escaped = pattern.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_").replace("*", "%")
    return c.like(escaped)


def all_of(*preds: Column) -> Column:
    """AND of predicates; no predicate matches every row."""
    return reduce(lambda a, b: a & b, preds) if preds else F.lit(True)


def any_of(*preds: Column) -> Column:
    """OR of predicates."""
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def negate(pred: Column) -> Column:
    """NOT that keeps rows where the predicate is NULL (the field is missing)."""
    return ~F.coalesce(pred, F.lit(False))


def where(sql: str) -> Column:
    """A SQL predicate in Spark's dialect, in place of the structured filters."""
    return F.expr(sql)


def _instant(x) -> Column | None:
    if x is None:
        return None
    return F.to_timestamp(F.lit(x)) if isinstance(x, str) else F.lit(x).cast("timestamp")


def time_range(df: DataFrame, start, end, time_col: str = "Timestamp") -> DataFrame:
    """Keep rows with ``start <= time < end`` (half-open); either bound may be None.

    Bounds are ISO texts (with a zone, e.g. '2026-03-04T00:00:00Z') or datetimes.
    On tables partitioned by UTC ``date`` the matching date range is added too,
    so only the partitions in range are listed and read.
    """
    t = F.col(time_col)
    lo, hi = _instant(start), _instant(end)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (t >= lo)
    if hi is not None:
        cond = cond & (t < hi)
    out = df.filter(cond)
    if "date" in df.columns:
        if lo is not None:
            out = out.filter(F.col("date") >= utc_date(lo))
        if hi is not None:
            out = out.filter(F.col("date") <= utc_date(hi))
    return out
