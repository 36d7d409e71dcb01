"""Packing of tokenised documents into training sequences with a controlled source mixture.

Every source has a queue of documents. Deficit round-robin visits the queues once
per window and lets each put in its target share of the tokens; the fraction of a
token that a queue is still owed is carried to the next window. As a queue's total
after ``j`` windows is then just its share of them, rounded down, any task can tell
where its documents go from the queue totals, without running through the windows
before. The stream of windows is cut into sequences; only the last can have padding.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.llm.tables import arrow_rows, stored
from tracelake.llm.tokens import _encoder, forget_encoders, id_encoder, vocabulary

SEQUENCE = 4096
MOST_QUEUES = 4096  # sources of a smaller share of the text than one in so many use one queue together
ENCODED = "doc_id long, queue int, part int, place long, n_tokens long, ids binary, source string"
PIECES = "array<struct<start:long,length:long,sequence_id:long,offset:long>>"


class Schedule:
    """Where the tokens of each queue go, given the queues' totals and target weights.

    While all queues have tokens left, windows hold them in proportion to the
    weights. When one runs dry, the rest share its part: a new phase begins.
    """

    def __init__(self, totals: list[int], weights: list[float]):
        left, self.phases = list(totals), []
        while any(left):
            active = [w if n else 0 for n, w in zip(left, weights)]
            if not any(active):  # only queues without a target are left
                active = left
            rounds = min(n / w for n, w in zip(left, active) if w)
            amounts = [n if w and n / w <= rounds else min(n, int(rounds * w)) for n, w in zip(left, active)]
            self.phases.append(amounts)
            left = [n - a for n, a in zip(left, amounts)]
        self.sizes = [max(1, -(-sum(a) // SEQUENCE)) for a in self.phases]
        self.window = lru_cache(1024)(self._window)

    def _window(self, phase: int, j: int) -> np.ndarray:
        """Places in the phase's stream at which each queue's part of window ``j`` begins."""
        amounts, n = np.array(self.phases[phase], np.int64), self.sizes[phase]
        before, after = (amounts // n * k + amounts % n * k // n for k in (j, j + 1))
        return before.sum() + np.r_[0, np.cumsum(after - before)[:-1]]

    def parts(self, queue: int, start: int, length: int) -> Iterator[tuple[int, int]]:
        """(place in the whole stream, number of tokens) for a stretch of one queue."""
        base = 0
        for phase, amounts in enumerate(self.phases):
            amount, n = amounts[queue], self.sizes[phase]
            while length and start < amount:
                j = -(-(start + 1) * n // amount) - 1
                begin, end = amount * j // n, amount * (j + 1) // n
                take = min(length, end - start)
                yield base + int(self.window(phase, j)[queue]) + start - begin, take
                start, length = start + take, length - take
            start -= amount
            if start < 0 or not length:
                return
            base += sum(amounts)


def _encode(shared, queues: dict[str, int], end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, filled = TaskContext.get().partitionId(), {}
        ids_of = _encoder(shared, id_encoder)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 250):
                rows = batch.slice(at, 250)
                encoded = ids_of(rows.column(1).fill_null("").to_pylist())
                encoded = [e + end for e in encoded]
                queue = [queues.get(s, len(queues)) for s in rows.column(2).to_pylist()]
                sizes, places = [len(e) // len(end) for e in encoded], []
                for q, n in zip(queue, sizes):
                    places.append(filled.get(q, 0))
                    filled[q] = places[-1] + n
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(queue, pa.int32()), pa.array([part] * len(rows), pa.int32()),
                     pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(encoded, pa.binary()),
                     rows.column(2)], ["doc_id", "queue", "part", "place", "n_tokens", "ids", "source"])

    return encode


def _cut(totals: list[int], weights: list[float]):
    """A column function: stretch of a queue -> its pieces, none across the border of a sequence."""

    def cut(stretches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        forget_encoders()
        schedule = Schedule(totals, weights)
        for queue, begin, n_tokens in stretches:
            yield _pieces(schedule, queue.to_pylist(), begin.to_pylist(), n_tokens.to_pylist())

    return F.arrow_udf(cut, PIECES)


def _pieces(schedule: Schedule, queues: list[int], begins: list[int], sizes: list[int]) -> pa.Array:
    rows, start, length, sequence, offset = [0], [], [], [], []
    for queue, begin, n in zip(queues, begins, sizes):
        done, reached = 0, None
        for place, size in schedule.parts(queue, begin, n):
            while size:
                take = min(size, SEQUENCE - place % SEQUENCE)
                if place == reached and place % SEQUENCE:
                    length[-1] += take
                else:
                    start.append(done)
                    length.append(take)
                    sequence.append(place // SEQUENCE)
                    offset.append(place % SEQUENCE)
                place, size, done = place + take, size - take, done + take
                reached = place
        rows.append(len(start))
    columns = [pa.array(x, pa.int64()) for x in (start, length, sequence, offset)]
    return pa.ListArray.from_arrays(pa.array(rows, pa.int32()),
                                    pa.StructArray.from_arrays(columns, ["start", "length", "sequence_id", "offset"]))


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, targets: dict[str, float] | None = None) -> DataFrame:
    """Pack all documents (doc_id, text, source) into sequences of 4096 tokens; returns their pieces.

    Each document's ids, with ``end_id`` behind them, lie in exactly one piece
    each. Returns doc_id, source, start (ids of the document before the piece),
    length, doc_tokens, sequence_id, offset (place in the sequence, without gaps)
    and tokens (the ids as little-endian 32-bit numbers).

    ``targets`` gives the wanted shares of sources; left out, every window holds
    the sources in the proportions of the whole table. Sources without a target
    come when the others are used up. Sources too small for a token in every
    window share a queue, so at most 4096 queues exist however many sources do.

    Null and empty texts consist of ``end_id`` alone, a null source is a source of
    its own, and rows that repeat a doc_id are packed like any others.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                             F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
    sizes = texts.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    least = (sizes.agg(F.sum("size")).first()[0] or 0) / MOST_QUEUES
    own = sizes.where((F.col("size") >= least) | F.col("source").isin(list(targets or {})))
    queues = {s: i for i, s in enumerate(sorted(r["source"] for r in own.select("source").collect()))}

    shared = vocabulary(spark, tokenizer_path)
    with arrow_rows(spark, 500):
        # Small row groups, as a task holds the one it writes in memory.
        encoded = stored(texts.mapInArrow(_encode(shared, queues, end_id), ENCODED), "encoded",
                         **{"parquet.block.size": str(16 * 2**20)})
    parts = encoded.groupBy("queue", "part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")
    parts = stored(parts.withColumn("before", before), "parts")
    totals = [0] * (len(queues) + 1)
    for queue, n in parts.groupBy("queue").agg(F.sum("n")).collect():
        totals[queue] = n
    weights = [(targets or {}).get(s, 0) for s in queues] + [0] if targets else totals
    begin = F.col("before") + F.col("place")
    placed = (encoded.join(parts.drop("n"), ["queue", "part"])
              .withColumn("pieces", _cut(totals, weights)("queue", begin, "n_tokens")))

    def with_tokens(piece: Column) -> Column:  # only numbers go to Python, the ids are cut here
        first, size = (piece["start"] * 4 + 1).cast("int"), (piece["length"] * 4).cast("int")
        return F.struct(piece["start"], piece["length"], piece["sequence_id"], piece["offset"],
                        F.substring("ids", first, size).alias("tokens"))

    return (placed.select("doc_id", "source", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform("pieces", with_tokens)))
            .select("doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"))
