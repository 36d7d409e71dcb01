"""Ready-made jobs over the corpus tables; each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.centroids import cluster
from tracelake.llm.decontamination import find_benchmark_text, n_hit
from tracelake.llm.language import identify_language, train
from tracelake.llm.line_templates import drop_recurring_lines
from tracelake.llm.long_repeats import remove_long_repeats
from tracelake.llm.near_duplicates import near_duplicates
from tracelake.llm.neighbours import nearest_neighbours
from tracelake.llm.packing import pack
from tracelake.llm.page_text import page_text
from tracelake.llm.tokens import count_tokens
from tracelake.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and which benchmark items it holds."""
    found = find_benchmark_text(_table(spark, folder, "documents").select("doc_id", "text"),
                                _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit().alias("n_hit"),
                        F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
                        (F.size("found.spans") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near-duplicates it belongs to and whether it represents the group."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of 1024 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (count_tokens(documents, _tokenizer("byte_bpe_50k.json"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                    (F.col("n_tokens") > 1024).alias("over_limit")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens; per piece its place and a checksum of its ids."""
    pieces = pack(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_without_long_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many were cut as repeats of earlier documents, and a digest of the rest."""
    kept = remove_long_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without lines whose template recurs across documents, and how many those were."""
    return drop_recurring_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language from text, declaration and source, and the probability of that."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = identify_language(documents, train(documents), F.col("lang"), F.col("source"), keep_text=False)
    return found.select("doc_id", "language", "confidence", (F.col("language") != "und").alias("kept"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its article's text and length."""
    return page_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector of 64 components: its cluster of 16, its squared distance and a digest of the centroid."""
    found = cluster(_table(spark, folder, "embeddings"), "vec_id", "embedding", dims=64)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and component up to 16: its projection, scaled to unit variance."""
    return whiten(_table(spark, folder, "embeddings"), "vec_id", "embedding", offset=1_000_000)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, its 20 nearest among all others by inner product."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0)
