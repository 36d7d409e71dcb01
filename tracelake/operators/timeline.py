"""Moving recorded telemetry onto a new timeline (backfills, test data, replays).

Recorded payloads and access-log batches are timed by their earliest
nanosecond time field. Outliers are clamped to the 5th-95th percentile range
over all signals, the clamped range is compressed into a replay cycle that
starts at an anchor time, and every time field of each payload is shifted by
its batch's offset. Gaps between batches scale with the cycle; times inside
one payload keep their differences.

Time fields are the quoted digit runs of ``startTimeUnixNano``,
``endTimeUnixNano``, ``timeUnixNano`` and ``observedTimeUnixNano``, found by
regular expression at any depth, even in text that isn't valid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.scalars import ns_to_timestamp
from tracelake.operators.ranking import global_rank, order_statistics

# A time field: key in double quotes, optional blanks, colon, optional blanks, quoted digits.
TIME_FIELD = r'"(startTimeUnixNano|endTimeUnixNano|timeUnixNano|observedTimeUnixNano)"\s*:\s*"(\d+)"'

PAYLOAD_MEMBERS = ("traces.json", "logs.json", "metrics.json")


def min_time_field(payload) -> Column:
    """Smallest quoted nanosecond time in a payload text; NULL when it has none."""
    p = F.col(payload) if isinstance(payload, str) else payload
    digits = F.regexp_extract_all(p, F.lit(TIME_FIELD), 2)
    return F.array_min(F.transform(digits, lambda d: d.try_cast("long")))


def payload_min_timestamps(payloads: DataFrame) -> DataFrame:
    """Payload lines of the signal members with their earliest time field; lines with none are dropped."""
    df = payloads.filter(F.col("member").isin(*PAYLOAD_MEMBERS) & ~F.col("payload").rlike(r"^\s*$"))
    df = df.select("archive", "member", "line_no", F.regexp_replace("member", r"\.json$", "").alias("signal"),
                   min_time_field("payload").alias("ts_ns"), "payload")
    return df.filter(F.col("ts_ns").isNotNull())


def merge_signals(*batches: DataFrame, signals=None) -> DataFrame:
    """UNION ALL of (signal, ts_ns, payload) batches, keeping only the selected signals (all by default)."""
    out = None
    for b in batches:
        b = b.select("signal", "ts_ns", "payload")
        out = b if out is None else out.unionByName(b)
    if signals is not None:
        out = out.filter(F.col("signal").isin(list(signals)))
    return out


def assign_batches(df: DataFrame, order: list[str], size: int = 50, ts_col: str = "ts_ns") -> DataFrame:
    """Global position ``seq`` in ``order``, ``batch_no = seq div size`` and the batch's first time.

    Positions come from a distributed rank (no single-task window); the batch
    start is a window over ``batch_no``, whose groups hold at most ``size`` rows.
    """
    ranked = global_rank(df, order, seq_col="seq")
    ranked = ranked.withColumn("batch_no", F.floor(F.col("seq") / F.lit(size)).cast("long"))
    first = F.min_by(F.col(ts_col), F.col("seq")).over(Window.partitionBy("batch_no"))
    return ranked.withColumn("batch_ts_ns", first)


def clamp_timestamps(df: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Add ``sort_ts_ns``: ts_ns clamped to [s[n div 20], s[19n div 20]] of all sorted times.

    The two bounds are counted from ``times``, a cheaper table with the same ``ts_ns``, if given.
    """
    bounds = order_statistics(df if times is None else times, "ts_ns", lambda n: [n // 20, 19 * n // 20])
    if not bounds:
        return df.withColumn("sort_ts_ns", F.col("ts_ns"))
    lo, hi = (F.lit(b).cast("long") for b in bounds)
    return df.withColumn("sort_ts_ns", F.greatest(lo, F.least(hi, F.col("ts_ns"))))


def timeline_summary(clamped: DataFrame, cycle_s: float = 600) -> DataFrame:
    """Per signal: batches, and the overall start, end, span (>= 1 ns) and cycle ratio."""
    per = clamped.groupBy("signal").agg(F.count(F.lit(1)).alias("batches"), F.min("sort_ts_ns").alias("_lo"),
                                        F.max("sort_ts_ns").alias("_hi"))
    whole = Window.partitionBy(F.lit(1))
    out = per.select("signal", "batches", F.min("_lo").over(whole).alias("start_ns"),
                     F.max("_hi").over(whole).alias("end_ns"))
    out = out.withColumn("span_ns", F.greatest(F.col("end_ns") - F.col("start_ns"), F.lit(1).cast("long")))
    return out.withColumn("ratio", F.lit(float(cycle_s)) / (F.col("span_ns").cast("double") / F.lit(1e9)))


def shift_payload_times(payload, offset) -> Column:
    """Add ``offset`` ns to every time field and drop white space around their colons; other text is unchanged.

    The text is split around the time fields; each rewritten field is zipped
    with the text that follows it, so no lambda refers back to the whole payload.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    off = F.col(offset) if isinstance(offset, str) else offset
    parts = F.split(p, TIME_FIELD, -1)
    keys = F.regexp_extract_all(p, F.lit(TIME_FIELD), 1)
    vals = F.regexp_extract_all(p, F.lit(TIME_FIELD), 2)
    shifted = F.transform(vals, lambda v: (v.cast("decimal(38,0)") + off.cast("decimal(38,0)")).cast("string"))
    fields = F.zip_with(keys, shifted, lambda k, v: F.concat(F.lit('"'), k, F.lit('":"'), v, F.lit('"')))
    pieces = F.zip_with(fields, F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(1))),
                        lambda f, rest: F.concat(f, F.coalesce(rest, F.lit(""))))
    return F.concat(F.element_at(parts, 1), F.array_join(pieces, ""))


def rebase_timeline(clamped: DataFrame, start_ns: int, ratio: float, anchor_ns: int) -> DataFrame:
    """Per batch: new_ts = anchor + trunc((sort_ts - start) * ratio), offset, and the shifted payload."""
    scaled = ((F.col("sort_ts_ns") - F.lit(start_ns)).cast("double") * F.lit(float(ratio))).cast("long")
    out = clamped.withColumn("new_ts_ns", F.lit(anchor_ns).cast("long") + scaled)
    out = out.withColumn("offset_ns", F.col("new_ts_ns") - F.col("sort_ts_ns"))
    return out.withColumn("payload", shift_payload_times("payload", "offset_ns"))


def shift_table_times(traces: DataFrame, offset_ns: int) -> DataFrame:
    """Shift span times (TimestampNs, Timestamp, event times) by ``offset_ns``; durations unchanged."""
    off_us = offset_ns // 1000
    ns = F.col("TimestampNs") + F.lit(offset_ns)
    events = F.transform("Events", lambda e: F.struct(
        F.timestamp_micros(F.unix_micros(e["Timestamp"]) + F.lit(off_us)).alias("Timestamp"),
        e["Name"].alias("Name"), e["Attributes"].alias("Attributes")))
    replaced = {"TimestampNs": ns, "Timestamp": ns_to_timestamp(ns), "Events": events}
    return traces.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in traces.columns])
