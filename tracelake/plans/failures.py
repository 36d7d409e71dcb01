"""Queries that look for the causes of failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import failures
from tracelake.plans import common as C


def error_origins(spark: SparkSession, root: str) -> DataFrame:
    """Where errors begin, and the last caller that each of them broke."""
    return failures.error_origins(C.traces(spark, root))


def failure_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute values, such as a host or version, that failed spans carry more often than others."""
    return failures.failure_attributes(C.traces(spark, root))


def container_load_at_failures(spark: SparkSession, root: str) -> DataFrame:
    """Container CPU and memory per service when spans failed, against when other spans ran."""
    return failures.load_at_failures(C.traces(spark, root), C.gauges(spark, root), [C.CONTAINER_CPU, C.CONTAINER_MEMORY])
