"""Ready-made queries and dashboards over a folder of telemetry tables.

Each public query function takes ``(spark, root)``, where ``root`` holds the
tables as ``<name>.parquet``, and returns a DataFrame.
"""
