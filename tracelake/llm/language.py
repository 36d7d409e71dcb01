"""Language identification by Bayesian fusion of the text with what is known about its origin.

The text's likelihood comes from letter trigrams. It is combined with the language
that the page or record declares, whose reliability is measured on the corpus, and
with a prior for the host. Host priors are grouped counts, smoothed towards those
of the address suffix, which are smoothed towards those of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.llm.words import LOWER, text_bytes

UNKNOWN = "und"
SLOTS = 1 << 16
STRENGTH = 200  # trigrams that count as independent evidence, as those of a long text are not
SMOOTHING = 20.0  # documents that the next higher level of the prior counts for
LETTER = np.array([i >= 128 or 97 <= i <= 122 for i in range(256)])
PIECE = 1 << 20


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all trigrams that hold letters only or one word edge, and where they are valid."""
    data = LOWER[data]
    letter = LETTER[data]
    code = np.where(letter, data, 32).astype(np.uint32)
    slots = ((code[:-2] * np.uint32(961) + code[1:-1]) * np.uint32(961) + code[2:]) * np.uint32(2654435761)
    return slots >> np.uint32(16), letter[1:-1] & (letter[:-2] | letter[2:])


def _count_trigrams(sample: pd.DataFrame) -> pd.DataFrame:
    """One row for the texts of one language: the language and its trigram counts as bytes."""
    counts = np.zeros(SLOTS, np.int64)
    for text in sample["text"]:
        slots, valid = _trigrams(np.frombuffer(f" {text} ".encode(), np.uint8))
        counts += np.bincount(slots[valid], minlength=SLOTS)
    return pd.DataFrame({"lang": sample["lang"].iloc[:1], "counts": [counts.tobytes()]})


def train(documents: DataFrame, rows: int = 3000) -> dict[str, np.ndarray]:
    """Trigram log-probabilities of every declared ``lang``, each from at most ``rows`` of its rows with ``text``.

    A language gets a model however rare it is in the table. The sample is the same
    for the same table however it is partitioned.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL AND lang <> ''")
    texts = labelled.select("lang", F.substring(F.col("text").cast("string"), 1, 5000).alias("text"),
                            F.xxhash64("doc_id", "text").alias("order"))
    texts = texts.withColumn("slice", F.shiftrightunsigned("order", 48))
    # The first slices of each language that hold enough rows, so that no task orders a whole language.
    before = Window.partitionBy("lang").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (texts.groupBy("lang", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
              .where(F.col("before") < rows).groupBy("lang").agg(F.max("slice").alias("last")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("slice", "order", "text"))
    sample = (texts.join(F.broadcast(slices), "lang").where("slice <= last").withColumn("place", place)
              .where(F.col("place") <= rows).select("lang", "text"))
    counted = sample.groupBy("lang").applyInPandas(_count_trigrams, "lang string, counts binary").collect()
    counts = {lang: np.frombuffer(data, np.int64) for lang, data in counted}
    return {k: np.log((v + 0.1) / (v.sum() + 0.1 * SLOTS)).astype(np.float32) for k, v in sorted(counts.items())}


def _likelihoods(shared, n_languages: int):
    def score(text: pa.Array) -> pa.Array:
        data, offsets = text_bytes(text)
        weights, out = shared.value, np.zeros((len(text), n_languages + 1), np.float32)
        for row in range(len(text)):
            sums, n = np.zeros(n_languages), 0
            for at in range(int(offsets[row]), int(offsets[row + 1]), PIECE):
                piece = data[at:min(at + PIECE + 2, int(offsets[row + 1]))]
                slots, valid = _trigrams(np.r_[np.uint8(32), piece, np.uint8(32)])
                slots = slots[valid]
                sums += weights[slots].sum(axis=0)
                n += len(slots)
            if n:
                out[row, :-1] = sums * (min(n, STRENGTH) / n)
                out[row, -1] = -np.log(SLOTS / 4) * min(n, STRENGTH)  # letters without any pattern
        return pa.array(list(out), pa.list_(pa.float32()))

    return F.arrow_udf(score, "array<float>")


def score_text(documents: DataFrame, model: dict[str, np.ndarray], name: str = "likelihoods") -> DataFrame:
    """Add the text's log-likelihood for every language of the model, and last for none of them."""
    table = np.stack(list(model.values()), axis=1) if model else np.zeros((SLOTS, 0), np.float32)
    shared = documents.sparkSession.sparkContext.broadcast(table)
    return documents.withColumn(name, _likelihoods(shared, len(model))(F.col("text").cast("string")))


def fuse(scored: DataFrame, languages: list[str], declared: Column, suffix: Column, host: Column,
         likelihoods: str = "likelihoods") -> DataFrame:
    """Replace the text likelihoods by language and confidence, its posterior probability.

    ``declared``, ``suffix`` and ``host`` are columns of ``scored`` and may be null,
    which is no evidence. ``scored`` is read twice and should be a stored table.
    """
    names = [*languages, UNKNOWN]
    named = scored.withColumns({"_declared": F.lower(F.regexp_extract(declared.cast("string"), "^[A-Za-z]+", 0)),
                                "_suffix": F.coalesce(suffix.cast("string"), F.lit("")),
                                "_host": F.coalesce(host.cast("string"), F.lit(""))})
    best = F.array_position(F.col(likelihoods), F.array_max(likelihoods)).cast("int")
    votes = named.where(F.array_min(likelihoods) < 0).groupBy("_suffix", "_host", "_declared", best.alias("vote"))
    votes = stored(votes.count(), "votes")

    def count(i: int) -> Column:
        return F.sum(F.when(F.col("vote") == i + 1, F.col("count")).otherwise(0))

    def smoothed(keys: list[str], parent: DataFrame | None, column: str) -> DataFrame:
        counts = votes.groupBy(*keys).agg(F.array(*[count(i) for i in range(len(names))]).alias("n"))
        counts = counts.join(parent, keys[:-1]) if len(keys) > 1 else counts.crossJoin(F.broadcast(parent)) \
            if parent is not None else counts
        above = F.col("above") if parent is not None else F.transform("n", lambda x: F.lit(1.0 / len(names)))
        size = F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x)
        return counts.select(*keys, F.zip_with("n", above, lambda x, p: x + p * SMOOTHING).alias("n"),
                             (size + SMOOTHING).alias("size")).select(
            *keys, F.expr("transform(n, x -> x / size)").alias(column))

    overall = smoothed([], None, "above")
    of_suffix = smoothed(["_suffix"], overall, "above")
    # Stored, so that the join below reads both sides fresh and Spark can split a host with very many documents.
    of_host = stored(smoothed(["_suffix", "_host"], of_suffix, "prior"), "host_priors")

    # How often texts of a language declare each language; one row per declared code.
    totals = votes.where("_declared <> ''").groupBy("vote").agg(F.sum("count").alias("all"))
    said = (votes.where("_declared <> ''").groupBy("_declared", "vote").agg(F.sum("count").alias("n")).join(totals, "vote")
            .groupBy("_declared").agg(F.map_from_entries(F.collect_list(F.struct(
                "vote", ((F.col("n") + 1) / (F.col("all") + len(names))).alias("p")))).alias("_said")))

    evidence = (named.join(of_host, ["_suffix", "_host"], "left").join(said, "_declared", "left"))
    weights = F.array(*[
        F.col(likelihoods)[i] + F.log(F.coalesce(F.col("prior")[i], F.lit(1.0 / len(names))))
        + F.when(F.col("_said").isNull(), 0.0).otherwise(F.log(F.coalesce(F.col("_said")[i + 1], F.lit(0.001))))
        for i in range(len(names))])
    evidence = evidence.withColumn("_weights", weights)
    top = F.array_max("_weights")
    total = F.expr("aggregate(transform(_weights, w -> exp(w - array_max(_weights))), 0D, (a, x) -> a + x)")
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("_weights", top).cast("int"))
    silent = F.array_min(likelihoods) == 0  # no letters, hence no text evidence
    return (evidence.withColumn("language", F.when(silent, F.lit(UNKNOWN)).otherwise(language))
            .withColumn("confidence", F.when(silent, F.lit(0.0)).otherwise(1 / total))
            .drop("_weights", "_declared", "_suffix", "_host", "_said", "prior", likelihoods))


def identify_language(documents: DataFrame, model: dict[str, np.ndarray], declared: Column, host: Column,
                      suffix: Column | None = None, keep_text: bool = True) -> DataFrame:
    """Add language and confidence to documents; ``und`` marks text in none of the model's languages.

    Null, empty and letterless texts are ``und`` with confidence 0, whatever they
    declare. Columns language and confidence are replaced, all others stay, but for
    ``text`` if ``keep_text`` is false. Missing declarations and hosts are no evidence.
    """
    documents = documents.drop("language", "confidence")
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if keep_text or c != "text"])
    scored = score_text(documents, model, "_likelihoods").select(
        row.alias("row"), F.col("_likelihoods").alias("likelihoods"), declared.alias("declared"), host.alias("host"),
        (F.lit(None).cast("string") if suffix is None else suffix).alias("suffix"))
    found = fuse(stored(scored, "scored"), list(model), F.col("declared"), F.col("suffix"), F.col("host"))
    return found.select("row.*", "language", "confidence")
