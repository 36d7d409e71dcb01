"""Scalar Column functions: time conversion, buckets, numeric text, access-log fields.

All are native Spark expressions, so they stay inside whole-stage codegen.
Time buckets use epoch arithmetic and therefore do not depend on the session
time zone: an hour bucket is always the UTC hour.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A whole text that is a decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Access-log time, as written by the web server: 20/Oct/2025:17:02:32 +0000
ACCESS_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_UNITS = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60, "minutes": 60,
          "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400, "days": 86400}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def every_seconds(every) -> int:
    """Bucket width in seconds from an int or text such as '1 hour', '5 minutes', '30s'."""
    if isinstance(every, (int, float)):
        return int(every)
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(every))
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"cannot read bucket width {every!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def floor_time(ts, every) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``every`` (UTC, independent of the session zone)."""
    step = every_seconds(every) * 1_000_000
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def floor_ns_to_timestamp(ns, every) -> Column:
    """Bucket start (timestamp) of an epoch-nanosecond column."""
    step = every_seconds(every) * 1_000_000_000
    n = _c(ns)
    return ns_to_timestamp(n - F.pmod(n, F.lit(step)))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    us = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(us / F.lit(86_400_000_000)).cast("int"))


def ns_div(ns, divisor: int) -> Column:
    """Exact floor division of epoch nanoseconds (beyond a double's 53-bit precision)."""
    n = _c(ns).cast("decimal(20,0)")
    return F.floor(n / F.lit(divisor).cast("decimal(20,0)")).cast("long")


def ns_to_timestamp(ns) -> Column:
    """Epoch nanoseconds to a timestamp, floored to the microsecond (exact integer arithmetic)."""
    return F.timestamp_micros(ns_div(ns, 1000))


def second_of(ts) -> Column:
    """A timestamp truncated to the whole second (the ``TimestampTime`` column)."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(1_000_000)))


def timestamp_to_ns(ts) -> Column:
    """Timestamp to epoch nanoseconds."""
    return F.unix_micros(_c(ts)) * F.lit(1000)


def numeric_text(c) -> Column:
    """Read text as a double when the whole text is a decimal number, else NULL ('-', '', lists)."""
    col = _c(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.try_cast("double"))


def numeric_attr(map_col, key: str) -> Column:
    """A string attribute read as a number; missing or non-numeric values give NULL."""
    return numeric_text(_c(map_col)[key])


def parse_access_time(c) -> Column:
    """'20/Oct/2025:17:02:32 +0200' to a timestamp, honouring the offset; NULL when it doesn't parse."""
    return F.try_to_timestamp(_c(c), F.lit(ACCESS_TIME_FORMAT))


def access_body(attrs) -> Column:
    """Request, status and bytes sent joined by spaces, '-' for a missing key."""
    m = _c(attrs)
    return F.concat_ws(" ", *[F.coalesce(m[k], F.lit("-")) for k in ("request", "status", "body_bytes_sent")])


def duration_ms(c, digits: int = 2) -> Column:
    """Nanoseconds to milliseconds rounded half away from zero."""
    return F.round(_c(c) / F.lit(1e6), digits)


def request_path(request) -> Column:
    """Path of an HTTP request line ('GET /a/b?x=1 HTTP/1.1' -> '/a/b'); NULL with fewer than two tokens."""
    parts = F.split(_c(request), " ")
    return F.when(F.size(parts) >= 2, F.substring_index(parts[1], "?", 1))


def is_http_error(status) -> Column:
    """Status text begins with 4 or 5."""
    s = _c(status)
    return s.startswith("4") | s.startswith("5")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def strict_json(text, schema: T.MapType | T.StructType) -> Column:
    """``text`` parsed as one complete JSON object, NULL if it is anything else.

    ``from_json`` stops after the first value and says nothing about what follows. The
    text is therefore read as the first element of an array whose second and last one
    holds the text's own hash: only if that is found where it belongs was the text one object.
    """
    digest = F.md5(_c(text))
    marked = F.concat(F.lit("["), _c(text), F.lit(',{"text_end":"'), digest, F.lit('"}]'))
    if isinstance(schema, T.StructType):
        schema = T.StructType([*schema.fields, T.StructField("text_end", T.StringType())])
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return bind(F.from_json(marked, T.ArrayType(schema), options),
                lambda v: F.when((F.size(v) == 2) & (F.get(v, 1)["text_end"] == digest), F.get(v, 0)))


def quote_numbers(text) -> Column:
    """Put the bare numbers of a JSON text in quotes, so that they keep their text (``0.10``, ``1e5``).

    Each match starts where the last one ended and steps over whole strings, so digits in strings stay as they are.
    """
    string = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
    return F.regexp_replace(_c(text), rf'\G([^"0-9-]*+(?:{string}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def json_object_text(text) -> Column:
    """The members of one complete JSON object as text, NULL if ``text`` is anything else.

    Numbers keep their spelling, the last of a repeated key wins, and objects and lists stay JSON.
    """
    text_map = T.MapType(T.StringType(), T.StringType())

    def member(quoted: Column, plain: Column) -> Column:
        nested = quoted["value"].startswith("{") | quoted["value"].startswith("[")
        return F.struct(quoted["key"].alias("key"), F.when(nested, plain["value"]).otherwise(quoted["value"]).alias("value"))

    def joined(plain: Column) -> Column:
        quoted = strict_json(quote_numbers(text), text_map)
        members = F.zip_with(F.map_entries(quoted), F.map_entries(plain), member)
        return F.when(plain.isNotNull(), map_from_entries_last_wins(members))

    return bind(strict_json(text, text_map), joined)


def map_from_entries_last_wins(entries) -> Column:
    """Build a string map from key/value structs where the last of a repeated key wins.

    Only lists with a repeated or missing key take the slow way: a fold in which each
    entry removes an earlier copy of its key. A missing list gives an empty map; entries
    with a NULL key are dropped.
    """
    empty = F.create_map().cast("map<string,string>")
    given = F.coalesce(_c(entries), F.array().cast("array<struct<key:string,value:string>>"))

    def built(e: Column) -> Column:
        keys = F.array_compact(F.array_distinct(F.transform(e, lambda x: x["key"])))
        folded = F.aggregate(e, empty, lambda acc, x: F.when(x["key"].isNull(), acc).otherwise(
            F.map_concat(F.map_filter(acc, lambda k, v: k != x["key"]), F.create_map(x["key"], x["value"]))))
        return F.when(F.size(keys) == F.size(e), F.map_from_entries(e)).otherwise(folded)

    return bind(given, built)
