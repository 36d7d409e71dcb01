"""Migration of the legacy single-table store of spans and logs.

The legacy ``log_stream`` table keeps spans and logs together with a ``type``
column, durations in milliseconds, and string and number attributes in two
maps. ``migrate_legacy`` splits it into span and log rows with the current
column names, nanosecond durations and one text attribute map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.scalars import second_of, timestamp_to_ns
from tracelake.tables import SCHEMAS

SEVERITY_NUMBERS = {"debug": 5, "info": 9, "warn": 13, "err": 17, "fatal": 21}  # by how the text begins


def migrate_legacy(df: DataFrame) -> DataFrame:
    """Rows of type 'span' or 'log' with a ``target`` table name; other types are dropped.

    Spans get SpanName and Duration (ms -> ns, rounded half away from zero);
    logs get SeverityText and Body. Attributes hold every string attribute plus
    every number attribute whose key is not among them, as decimal text.
    """
    df = df.filter(F.col("type").isin("span", "log"))
    is_span = F.col("type") == "span"
    strings = F.coalesce(F.col("_string_attributes"), F.create_map().cast("map<string,string>"))
    numbers = F.coalesce(F.col("_number_attributes"), F.create_map().cast("map<string,double>"))
    extra = F.map_filter(F.transform_values(numbers, lambda k, v: v.cast("string")),
                         lambda k, v: ~F.array_contains(F.map_keys(strings), k))
    return df.select(
        F.when(is_span, F.lit("otel_traces")).otherwise(F.lit("otel_logs")).alias("target"),
        F.col("timestamp").alias("Timestamp"),
        F.col("_service").alias("ServiceName"),
        F.when(is_span, F.col("span_name")).alias("SpanName"),
        F.when(is_span, F.round(F.col("_duration") * F.lit(1e6)).cast("long")).alias("Duration"),
        F.when(~is_span, F.col("severity_text")).alias("SeverityText"),
        F.when(~is_span, F.col("_hdx_body")).alias("Body"),
        F.map_concat(strings, extra).alias("Attributes"))


def as_signal_rows(migrated: DataFrame, table: str) -> DataFrame:
    """Whole rows of a signal table from migrated ones; what the legacy store lacks is empty, not NULL."""
    severity = F.lit(0)
    for start, number in SEVERITY_NUMBERS.items():
        severity = F.when(F.lower("SeverityText").startswith(start), number).otherwise(severity)
    known = {"TimestampNs": timestamp_to_ns("Timestamp"), "TimestampTime": second_of("Timestamp"),
             "SpanAttributes": F.col("Attributes"), "LogAttributes": F.col("Attributes"), "SeverityNumber": severity,
             "SeverityText": F.coalesce("SeverityText", F.lit("")), "StatusCode": F.lit("STATUS_CODE_UNSET"),
             "ResourceAttributes": F.create_map(F.lit("service.name"), F.col("ServiceName"))}

    def column(field: T.StructField):
        if field.name in known or field.name in migrated.columns:
            value = known.get(field.name, F.col(field.name))
        else:
            value = F.array() if isinstance(field.dataType, T.ArrayType) else F.lit("")
        return value.cast(field.dataType).alias(field.name)

    return migrated.filter(F.col("target") == table).select(*map(column, SCHEMAS[table].fields))
