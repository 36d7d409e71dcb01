"""Boilerplate lines by a log-template tree.

As in log parsing, a line's path in a tree of fixed depth is its number of words and
its leading words, where words with digits count as variable. Within a leaf of the
tree, a word that few documents have at its place is a field. So is a frequent word whose
place holds many different words in lines that are otherwise the same. Lines that differ in
names or numbers thus share a template. A short line has no fields and is its own template.
Lines whose template recurs across documents are dropped. Copies of a document count once, so
that a text isn't taken for boilerplate because it was published several times.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.near_duplicates import near_duplicates
from tracelake.llm.tables import stored

LEADING = 3  # words that lead through the tree
SHORT = 4  # words up to which all of a line's words are constant
LEAST_DOCUMENTS = 5
LEAST_DOCUMENTS_SHORT = 10  # short lines also recur by chance
FIELD_VALUES = 10  # different words at a place of otherwise equal templates that make it a field
LEAST_CONSTANT = 0.7  # share of a template's words that are no fields
COPY_LENGTH = 4 / 3  # copies of a text are at most this much longer than it
FIELD = "<*>"


def _masked(words: Column) -> Column:
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit(FIELD)).otherwise(w))


def _lines(documents: DataFrame, least: int, least_short: int) -> DataFrame:
    """doc_id, line (its number), words and leaf of every line with words, and how many documents make it recur.

    ``size`` is the step that the document's length has reached, where each step is ``COPY_LENGTH`` times the one before.
    """
    # Words are split before lines become rows, as a filter behind the split would have Spark split twice.
    words = F.transform(F.split(F.col("text").cast("string"), "\n"), lambda line: F.split(F.trim(line), r"\s+"))
    size = F.floor(F.log(F.length(F.col("text").cast("string")) + 1.0) / math.log(COPY_LENGTH)).cast("int")
    lines = documents.select(F.col("doc_id").cast("long"), size.alias("size"), F.posexplode(words).alias("line", "words"))
    lines = lines.where((F.size("words") > 2) | (F.array_join("words", "") != ""))  # a blank line splits into two at most
    short = F.size("words") <= SHORT
    path = F.when(short, F.col("words")).otherwise(_masked(F.slice("words", 1, LEADING)))
    return lines.withColumns({"leaf": F.xxhash64(F.size("words"), path),
                              "least": F.when(short, least_short).otherwise(least)})


def without_frequent_fields(templates: DataFrame) -> DataFrame:
    """Take frequent fields out of templates (text, leaf, n_words, constants); returns text and template.

    A place is a field if at least ``FIELD_VALUES`` different words fill it in templates that
    agree in all their other constants. A template that would be left with too few constants stays as it is.
    """
    numbered = stored(templates.withColumn("template", F.xxhash64("leaf", "constants")), "constants")
    # Taking a constant's hash out of the sum of all (by XOR) leaves that of the others, in linear time for long lines.
    whole = F.aggregate("constants", F.lit(0).cast("long"), lambda sum_, c: sum_.bitwiseXOR(F.xxhash64(c)))
    places = (numbered.dropDuplicates(["template"]).withColumn("whole", whole)
              .select("template", "leaf", "whole", F.explode("constants").alias("c"))
              .select("template", "c.place", "c.word",
                      F.xxhash64("leaf", "c.place", F.col("whole").bitwiseXOR(F.xxhash64("c"))).alias("rest")))
    varied = stored(places.groupBy("rest").agg(F.count_distinct("word").alias("values"))
                    .where(F.col("values") >= FIELD_VALUES).select("rest"), "varied")
    fields = places.join(varied, "rest").groupBy("template").agg(F.collect_set("place").alias("fields"))
    left = F.filter("constants", lambda c: ~F.array_contains("fields", c["place"]))
    general = numbered.join(stored(fields, "fields"), "template", "left").withColumn("left", left)
    enough = F.col("fields").isNotNull() & (F.size("left") >= LEAST_CONSTANT * F.col("n_words"))
    return general.select("text", F.when(enough, F.xxhash64("leaf", "left")).otherwise(F.col("template")).alias("template"))


def recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS, least_short: int = LEAST_DOCUMENTS_SHORT) -> DataFrame:
    """Return (doc_id, line) for the lines whose template recurs in documents that are no copies of each other."""
    lines = _lines(documents, least, least_short)
    common = (lines.select("leaf", "least", "doc_id").distinct().groupBy("leaf", "least").count()
              .where("count >= least").select("leaf"))
    inside = stored(lines.join(stored(common, "leaves"), "leaf")
                    .withColumn("words", F.when(F.size("words") <= SHORT, F.col("words")).otherwise(_masked("words")))
                    .withColumn("text", F.xxhash64("leaf", "words")), "lines")

    texts = (inside.select("text", "doc_id").distinct().groupBy("text").count()
             .join(inside.select("text", "leaf", "words").dropDuplicates(["text"]), "text"))
    words = stored(texts.select("text", "leaf", "count", F.posexplode("words").alias("place", "word")), "words")
    constant = (words.groupBy("leaf", "place", "word").agg(F.sum("count").alias("documents"))
                .where((F.col("documents") >= least) & (F.col("word") != FIELD)).drop("documents"))
    parts = words.join(constant.withColumn("constant", F.lit(1)), ["leaf", "place", "word"], "left")
    templates = (parts.groupBy("text", "leaf").agg(
        F.avg(F.coalesce("constant", F.lit(0))).alias("share"), F.count("*").alias("n_words"),
        F.sort_array(F.collect_list(F.when(F.col("constant") == 1, F.struct("place", "word")))).alias("constants"))
        .where(F.col("share") >= LEAST_CONSTANT).drop("share"))
    templates = without_frequent_fields(templates)
    found = stored(inside.select("doc_id", "size", "line", "least", "text").join(templates, "text").drop("text"), "templates")
    found = stored(_recurring(found), "recurring_lines")

    # Texts of very different lengths are no copies. That settles most templates; only the others' documents are compared.
    sizes = found.select("template", "least", "size").distinct().groupBy("template", "least").agg(
        F.count_if(F.col("size") % 2 == 0).alias("even"), F.count_if(F.col("size") % 2 == 1).alias("odd"))
    settled = stored(sizes.where("greatest(even, odd) >= least").select("template"), "settled")
    unsettled = stored(found.join(settled, "template", "left_anti"), "unsettled")
    suspects = stored(documents.select("doc_id", "text").join(
        stored(unsettled.select("doc_id").distinct(), "suspects"), "doc_id", "left_semi"), "suspect_texts")
    copies = near_duplicates(suspects).where("NOT kept").select("doc_id", F.col("component_id").alias("original")).distinct()
    unsettled = unsettled.join(stored(copies, "copies"), "doc_id", "left")
    judged = _recurring(unsettled.withColumn("original", F.coalesce("original", "doc_id")), "original")
    return found.join(settled, "template").select("doc_id", "line").union(judged.select("doc_id", "line"))


def _recurring(lines: DataFrame, document: str = "doc_id") -> DataFrame:
    """The rows whose template has enough different values of ``document``."""
    often = (lines.select("template", "least", document).distinct().groupBy("template", "least").count()
             .where("count >= least").select("template"))
    return lines.join(stored(often, "recurring"), "template")  # stored, so that Spark can split a very common template


def drop_recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS,
                         least_short: int = LEAST_DOCUMENTS_SHORT) -> DataFrame:
    """Drop boilerplate lines from ``text`` and add n_lines and n_dropped.

    A line is judged by the documents that have it, near-duplicates of similar length counted as one, and
    then goes from all of them, however much of a document that is. What only copies of
    one document share stays, for the removal of duplicate documents to judge.

    A line of up to four words recurs if ``least_short`` documents have it, a longer one if ``least`` do. Blank
    lines are kept. Null and empty texts stay as they are, with no lines dropped. Repeated rows
    count as one document; rows without a doc_id are not changed.
    Existing columns n_lines and n_dropped are replaced.
    """
    drops = stored(recurring_lines(documents.where("doc_id IS NOT NULL"), least, least_short).distinct().groupBy("doc_id")
                   .agg(F.collect_list("line").alias("lines")), "drops")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    found = rows.join(drops.hint("merge"), "doc_id", "left")  # drops grow with the documents: never broadcast them
    text = F.col("row.text").cast("string")
    drop = F.coalesce("lines", F.array().cast("array<int>"))
    lines = F.split(text, "\n")
    left = F.transform(F.array(F.struct(lines.alias("lines"), drop.alias("drop"))), lambda x: F.array_join(
        F.filter(x["lines"], lambda line, i: ~F.array_contains(x["drop"], i)), "\n"))[0]
    n_lines = F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long")
    others = [F.when(F.size(drop) > 0, left).otherwise(text).alias("text") if c == "text" else F.col(f"row.`{c}`")
              for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*others, n_lines.alias("n_lines"), F.size(drop).cast("long").alias("n_dropped"))
