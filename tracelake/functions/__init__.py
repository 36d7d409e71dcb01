"""Column expressions: filters, parsers, time buckets and display formats."""

from tracelake.functions.filters import (
    all_of, any_of, attr, compare, eq, isin, negate, phrase, severity, time_range, where, wildcard,
)
from tracelake.functions.formatting import format_value
from tracelake.functions.scalars import (
    access_body, duration_ms, floor_ns_to_timestamp, floor_time, is_http_error, map_from_entries_last_wins,
    ns_to_timestamp, numeric_attr, numeric_text, parse_access_time, request_path, second_of,
    timestamp_to_ns, utc_date,
)

__all__ = [
    "all_of", "any_of", "attr", "compare", "eq", "isin", "negate", "phrase", "severity", "time_range", "where",
    "wildcard", "format_value", "access_body", "duration_ms", "floor_ns_to_timestamp", "floor_time",
    "is_http_error", "map_from_entries_last_wins", "ns_to_timestamp", "numeric_attr", "numeric_text",
    "parse_access_time", "request_path", "second_of", "timestamp_to_ns", "utc_date",
]
