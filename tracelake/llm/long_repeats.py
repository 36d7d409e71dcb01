"""Remove long passages that an earlier document already has, found by recompression.

Recompression rewrites a text in rounds: short runs of equal words, then pairs of
neighbours, become single symbols. Names are hashes of what they stand for, so all
tasks name alike without exchanging tables, and whether two neighbours merge depends
on them alone. Equal passages therefore get equal symbols inside, wherever they lie.

Every window of 50 words holds a symbol boundary whose surroundings lie within the
window. One such place is chosen per window; documents that share the words around a
chosen place are compared, and only there are whole windows hashed and matched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored
from tracelake.llm.words import hashed_words, mix, window_hashes

WINDOW = 50
REACH = 10  # words on each side of a boundary that name it; its symbols depend on 8 at most
ZONE = WINDOW - 2 * REACH + 1
NONE = np.uint64(2**64 - 1)


def boundaries(words: np.ndarray) -> np.ndarray:
    """First words of the symbols after one round of runs and two of pairs; symbols have up to 8 words."""
    twin = np.zeros(len(words) + 3, bool)  # twin[i + 1]: words i - 1 and i are equal
    twin[2:-2] = words[1:] == words[:-1]
    joins = twin[1:-2] & ~twin[:-3] & ~twin[2:-1]  # runs of exactly two; longer ones stay as they are
    starts = np.flatnonzero(~joins)
    symbols = np.where(np.r_[joins[1:], False], mix(words + np.uint64(1)), words)[starts]
    for turn in (2, 3):
        side = mix(symbols + np.uint64(turn)) & np.uint64(1)
        pair = (side[:-1] == 0) & (side[1:] == 1)
        named = mix(symbols[:-1] * np.uint64(0x9E3779B97F4A7C15) + symbols[1:])
        symbols[:-1] = np.where(pair, named, symbols[:-1])
        keep = np.r_[True, ~pair]
        starts, symbols = starts[keep], symbols[keep]
    return starts


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours."""
    step = 1
    while step * 2 <= width:
        values, step = best(values[:-step], values[step:]), step * 2
    rest = width - step
    return best(values[:-rest], values[rest:]) if rest else values


def chosen(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window its chosen place, named by the words around it; and the distinct places of the text."""
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    around = window_hashes(words, 2 * REACH)
    at = boundaries(words) - REACH
    at = at[(at >= 0) & (at < len(around))]
    values = np.full(len(around), NONE)
    values[at] = around[at]
    lowest = sliding(values, ZONE, np.minimum)
    return lowest, np.unique(lowest)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, words in hashed_words(batch.column(1)):
            order = np.arange(len(words), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            whole = [int(mix(words + order + np.uint64(seed)).sum().view(np.int64)) for seed in (0, 1)]
            rows.append((len(words), *whole, chosen(words)[1].view(np.int64)))
        n, a, b, places = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(places, pa.list_(pa.int64()))],
            ["doc_id", "n_words", "text_a", "text_b", "places"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the windows whose chosen place is shared with another document."""
    for batch in batches:
        ids, shared = batch.column("doc_id").to_numpy(), batch.column("shared")
        for i, words in hashed_words(batch.column("text")):
            places = np.asarray(shared[i].values).view(np.uint64)
            starts = np.flatnonzero(np.isin(chosen(words)[0], places))
            if len(starts):
                hashes = window_hashes(words, WINDOW)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), ids[i])), pa.array(starts, pa.int32()),
                                                  pa.array(hashes)], ["doc_id", "start", "window"])


def _cut(text: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
    """Drop the words of the windows at ``starts``, or all words of a copy, and join the rest by single spaces."""
    rows = []
    for value, begin, whole in zip(text.cast(pa.binary()), starts, copy):
        words = (value.as_py() or b"").split()
        n = len(words)
        if whole.as_py() and n >= WINDOW:
            words = []
        elif begin.is_valid:
            edge = np.zeros(n + 1, np.int32)
            first = np.unique(np.asarray(begin.values))
            np.add.at(edge, first, 1)
            np.add.at(edge, first + WINDOW, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
        rows.append({"text": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words)})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def remove_long_repeats(documents: DataFrame, kept: str = "kept") -> DataFrame:
    """Add ``kept``: the text without passages of 50 or more words that a document of smaller id has.

    Words are runs of characters other than ASCII blanks, compared as they are.
    ``kept`` holds text (the remaining words joined by single spaces), n_words and
    n_removed. Every run of 50 words is judged on the input, not on what is left;
    repeats within one document stay. A column of that name is replaced.

    Null and empty texts have no words. ``doc_id`` identifies a text: repeated rows
    are treated alike. Rows without an id are neither changed nor a reason to change
    others.
    """
    cut = F.arrow_udf(_cut, "text string, n_words long, n_removed long")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    named = stored(texts.mapInArrow(_places, "doc_id long, n_words long, text_a long, text_b long, places array<long>"),
                   "places")

    whole = ["text_a", "text_b", "n_words"]
    twins = (named.where(F.col("n_words") >= WINDOW).groupBy(*whole)
             .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last"))
    copies = stored(named.select("doc_id", *whole).join(twins, whole).where("doc_id > first")
                    .select("doc_id", F.lit(True).alias("copy")).distinct(), "copies")

    places = named.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("places").alias("place"))
    met = places.groupBy("place").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    shared = stored(places.join(met.select("place"), "place").groupBy("doc_id")
                    .agg(F.collect_set("place").alias("shared")), "shared")
    windows = stored(texts.join(shared, "doc_id").mapInArrow(_windows, "doc_id long, start int, window long"), "windows")
    first = (windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    starts = (windows.join(first, "window").where("doc_id > first")
              .groupBy("doc_id").agg(F.collect_list("start").alias("starts")))

    changes = stored(starts.join(copies, "doc_id", "full"), "changes")
    rows = documents.drop(kept).select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    found = rows.join(changes, "doc_id", "left")
    return found.select("row.*", cut(F.col("row.text").cast("string"), "starts", "copy").alias(kept))
