"""tracelake: OpenTelemetry and access-log analytics on Spark DataFrames.

The library loads traces, logs, metrics and web-server access logs into
Parquet tables (batch or Structured Streaming) and offers DataFrame-in,
DataFrame-out functions to search, profile, chart and report on them.

Sub-packages:

* ``functions`` – Column expressions: filters, parsers, time buckets, display formats.
* ``operators`` – DataFrame operators: chart aggregation, quantiles, ranking,
  discovery, trace analysis, metric deltas, sketches.
* ``sources`` – OTLP and access-log decoding/encoding, table IO, legacy migration.
* ``plans`` – ready-made queries and dashboards over a folder of tables.
* ``streaming`` – continuous ingestion and live charts.
"""

__version__ = "0.1.0"
