"""The corpus operators as steps from a documents table to training sequences.

Each step takes (spark, documents, folder of tables) and returns a table with the
columns of documents, but for the last, which returns pieces of packed sequences.
Columns beyond doc_id, text, lang, source and n_chars pass through, whatever their names.
Null and empty texts have no known language, so the first step drops them. Of repeated
rows, and of rows with one doc_id, the step for near-duplicates keeps one. Rows without a
doc_id are kept as texts of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.decontamination import find_benchmark_text, telling_text
from tracelake.llm.language import UNKNOWN, identify_language, train
from tracelake.llm.line_templates import drop_recurring_lines
from tracelake.llm.near_duplicates import near_duplicates
from tracelake.llm.packing import pack
from tracelake.llm.tables import stored


def _own_columns(documents: DataFrame) -> DataFrame:
    """The columns that steps read, and ``row`` with all but the text, so that no result can replace one of the table's."""
    return documents.select(*[c for c in ("doc_id", "text", "lang", "source") if c in documents.columns],
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != "text"]).alias("row"))


def _as_before(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages."""
    found = identify_language(_own_columns(documents), train(documents), F.col("lang"), F.col("source"))
    return _as_before(found.where(F.col("language") != UNKNOWN), documents.columns)


def drop_boilerplate(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents; n_chars follows the text."""
    found = drop_recurring_lines(_own_columns(documents))
    return _as_before(found, documents.columns, n_chars=F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of each document."""
    dropped = near_duplicates(documents).where("NOT kept").select("doc_id")
    left = documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
    repeated = stored(left.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    rows = left.select("doc_id", F.struct("*").alias("row")).join(repeated, "doc_id", "left_semi")
    once = rows.groupBy("doc_id").agg(F.first("row").alias("row")).select("row.*")
    return left.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(once)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of the benchmark, or a short question with its answer."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = find_benchmark_text(_own_columns(documents), telling_text(benchmark))
    return _as_before(found.where(F.size("found.spans") == 0), documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences of 4096 tokens."""
    return pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
