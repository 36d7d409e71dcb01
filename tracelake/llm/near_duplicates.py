"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes its set of distinct word shingles. Texts with equal sets
   are joined at once and only the one with the smallest id goes on.
2. MinHash minima form bands; documents that share a band are candidates. They
   are grouped under the smallest document of the band, which brings most bands
   of one family of copies into the same group, so little is sent twice.
3. The low bits of the minima, packed into a few numbers, estimate the
   similarity of the pairs in a group by bit counts, corrected for chance
   collisions. Pairs near or over the threshold are confirmed on full sets.
4. Connected components of the links give the groups of near-duplicates.

A group too large for one task is dealt into blocks, and every two blocks meet
in a task of their own; pairs never leave the task, only one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.components import components
from tracelake.llm.tables import stored
from tracelake.llm.words import hashed_words, mix, odd_numbers, window_hashes

SHINGLE = 5
BANDS, ROWS = 32, 4  # misses a pair of similarity 0.75 once in 200,000 times
LOW_BITS = 2
BLOCK_SHINGLES = 1_000_000  # shingles of one block, 8 MB
BLOCK_DOCUMENTS = 2000  # a task compares all documents of two blocks, in matrices of up to 130 MB
FACTORS = odd_numbers(BANDS * ROWS, 99).astype(np.uint32) | np.uint32(1)
SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature array<long>"


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle."""
    return np.unique(window_hashes(words, min(SHINGLE, len(words)))) if len(words) else words


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(lowest, np.multiply.outer(FACTORS, values[at:at + 512]).min(axis=1), out=lowest)
    return lowest


def packed(lowest: np.ndarray) -> np.ndarray:
    """The low bits of all minima in 64-bit numbers."""
    per = 64 // LOW_BITS
    low = (lowest & np.uint32(2**LOW_BITS - 1)).astype(np.uint64).reshape(-1, per)
    return np.bitwise_or.reduce(low << (np.arange(per, dtype=np.uint64) * np.uint64(LOW_BITS)), axis=1)


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of every row of ``a`` with every row of ``b`` from packed low bits."""
    ones = np.uint64(sum(1 << i for i in range(0, 64, LOW_BITS)))
    differ = np.zeros((len(a), len(b)), np.int32)
    for j in range(a.shape[1]):
        x = a[:, j, None] ^ b[None, :, j]
        for shift in range(1, LOW_BITS):
            x |= (a[:, j, None] ^ b[None, :, j]) >> np.uint64(shift)
        differ += np.bitwise_count(x & ones)
    by_chance = 2.0 ** -LOW_BITS
    return (1 - differ / (a.shape[1] * 64 // LOW_BITS) - by_chance) / (1 - by_chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        ids = batch.column(0).to_pylist()
        for i, words in hashed_words(batch.column(1), lower=True):
            found = shingles(words)
            if not len(found):
                rows.append((ids[i], 0, None, None, None, None))
                continue
            lowest = minima(found)
            bands = np.arange(BANDS, dtype=np.uint64)
            for part in lowest.reshape(BANDS, ROWS).T:
                bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + part)
            rows.append((ids[i], len(found), int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64)),
                         bands.view(np.int64), packed(lowest).view(np.int64)))
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, shingles as bytes)."""
    for batch in batches:
        sets = [shingles(words).tobytes() for _, words in hashed_words(batch.column(1), lower=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection size of every two sets, as products of 0/1 matrices a few thousand shingles wide."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[place[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        at, to = np.searchsorted(column, (begin, begin + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[at:to], column[at:to] - begin] = 1
        common += has @ has.T
    return common


def _links(threshold_percent: int):
    lowest_estimate = threshold_percent / 100 - 0.25  # five standard errors of the estimate

    def link(group: pd.DataFrame) -> pd.DataFrame:
        """One row per document that has a link: itself and the smallest document it is connected to here."""
        group = group.drop_duplicates("doc_id").sort_values("doc_id")
        ids = group["doc_id"].to_numpy()
        signature = np.stack(group["signature"].to_list()).view(np.uint64)
        near = np.zeros(len(ids), bool)
        for at in range(0, len(ids), 256):
            close = estimates(signature[at:at + 256], signature) >= lowest_estimate
            close[np.arange(len(close)), np.arange(at, at + len(close))] = False
            near[at:at + 256] = close.any(axis=1)
        ids = ids[near]
        if not len(ids):
            return pd.DataFrame({"doc_id": ids, "root": ids})
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"][near]]
        common = common_counts(sets)
        size = np.array([len(s) for s in sets], np.float64)
        linked = 100 * common >= threshold_percent * (size[:, None] + size[None, :] - common)
        np.fill_diagonal(linked, True)
        root = np.arange(len(ids))
        while True:
            lower = np.array([root[row].min() for row in linked])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        moved = root != np.arange(len(ids))
        return pd.DataFrame({"doc_id": ids[moved], "root": ids[root[moved]]})

    return link


def dealt(grouped: DataFrame) -> DataFrame:
    """Deal (group, doc_id, n_shingles) into pairs of blocks: doc_id, group, low, high.

    Every two documents of a group meet in at least one pair; a small group is one block.
    """
    blocks = grouped.groupBy("group").agg(F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES),
                                                     F.ceil(F.count("*") / BLOCK_DOCUMENTS)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long")))
                      .otherwise(F.array_except(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), F.array("own"))))
    return (grouped.join(blocks, "group").withColumn("own", own).withColumn("other", other)
            .select("doc_id", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_duplicates(documents: DataFrame, threshold_percent: int = 75) -> DataFrame:
    """Group documents whose word 5-shingle sets have a Jaccard similarity of at least ``threshold_percent``.

    Reads ``doc_id`` and ``text``; other columns are ignored. ``A`` to ``Z`` count
    as lower case and words are split at ASCII blanks. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links, itself included) and kept (whether that is the document itself).

    A null or empty text has no shingles and links with nothing. Rows that repeat
    a doc_id count as one document and get equal component ids. A row without an
    id can't represent a group: it is kept and has no component.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(texts.mapInArrow(_signatures, SIGNATURE), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")

    same_set = ["set_a", "set_b", "n_shingles"]
    repeated = (usable.groupBy(*same_set).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where("first < last").drop("last"))
    repeated = stored(repeated, "repeated")  # lets Spark split a set with very many copies in the join
    copies = stored(usable.select("doc_id", *same_set).join(repeated, same_set).where("doc_id > first")
                    .select("doc_id", "first"), "copies")
    single = usable.join(copies, "doc_id", "left_anti")

    banded = stored(single.select("doc_id", "n_shingles", F.explode("bands").alias("band")), "bands")
    hubs = (banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
            .where("hub < last").drop("last"))
    met = stored(banded.join(hubs, "band").select("hub", "doc_id", "n_shingles").distinct(), "candidates")
    upper = met.groupBy(F.col("doc_id").alias("hub")).agg(F.min("hub").alias("group"))
    grouped = stored(met.join(upper, "hub").select("group", "doc_id", "n_shingles").distinct(), "groups")

    members = grouped.select("doc_id").distinct()
    sets = texts.join(members, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles binary")
    full = stored(sets.join(single.select("doc_id", "signature"), "doc_id"), "sets")
    links = (dealt(grouped).join(full, "doc_id").groupBy("group", "low", "high")
             .applyInPandas(_links(threshold_percent), "doc_id long, root long"))

    roots = components(links, "doc_id", "root")
    joined = (copies.join(roots.withColumnRenamed("node", "first"), "first", "left")
              .select("doc_id", F.coalesce("root", "first").alias("root"))
              .union(roots.select("node", "root")))
    return (signed.select("doc_id", "n_shingles").join(joined, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))

