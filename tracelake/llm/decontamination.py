"""Benchmark decontamination: find test questions and answers inside documents.

The benchmark's texts are normalised to words and cut into windows, and one
Aho-Corasick automaton over word numbers holds all windows. Each document is
scanned once; what is found is mapped back to offsets in the original text.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from ahocorasick import KEY_SEQUENCE, STORE_ANY, Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored

WINDOW = 10
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # applied after A-Z became a-z
UPPER = {i: i + 32 for i in range(65, 91)}
# The same rule on UTF-8 bytes: digits, letters and all bytes of other characters stay, the rest is blank.
BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or 48 <= i <= 57 or 97 <= i <= 122 else 32 for i in range(256))
BLOCK_BYTES = 2_000_000  # benchmark text in one automaton, which then takes up to about 200 MB
FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.string()))])
FOUND_TYPE = ("n_words long, spans array<struct<first: long, last: long, start: long, stop: long>>, "
              "items array<string>")


def split_words(text: bytes) -> list[bytes]:
    return text.translate(BYTES).split()


class Windows:
    """The automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text.encode()))
            for at in range(max(1, len(words) - WINDOW + 1) if words else 0):
                owners.setdefault(words[at:at + WINDOW], set()).add(item)
        self.automaton = Automaton(STORE_ANY, KEY_SEQUENCE) if owners else None
        for window, found in owners.items():
            self.automaton.add_word(window, (len(window), found))
        if owners:
            self.automaton.make_automaton()

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (first, last) word ranges inside windows, and the items they belong to."""
        if not words or self.automaton is None:
            return [], set()
        ranges, items = [], set()
        number = self.numbers.get
        for last, (size, owners) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            ranges.append((last - size + 1, last))
            items |= owners
        return merged(ranges), items


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


_built: dict[str, Windows] = {}  # of this worker process, kept between tasks


def _scanner(items):
    """A column function (text, found so far) -> found, for the broadcast ``items``."""
    key = uuid.uuid4().hex

    def scan(text: pa.Array, before: pa.Array) -> pa.Array:
        if key not in _built:
            _built.clear()
            _built[key] = Windows(items.value)
        windows, rows = _built[key], []
        for value, earlier in zip(text.cast(pa.binary()), before):
            value, earlier = value.as_py() or b"", earlier.as_py()
            words = split_words(value)
            ranges, found = windows.scan(words)
            if earlier:
                ranges = merged(ranges + [(x["first"], x["last"]) for x in earlier["spans"]])
                found |= set(earlier["items"])
            places = [m.span() for m in WORD.finditer(value.decode().translate(UPPER))] if ranges else []
            rows.append({"n_words": len(words), "items": sorted(found), "spans": [
                {"first": a, "last": b, "start": places[a][0], "stop": places[b][1]} for a, b in ranges]})
        return pa.array(rows, FOUND)

    return F.arrow_udf(scan, FOUND_TYPE)


def n_hit(found: str = "found") -> Column:
    """Words of a document that lie inside benchmark windows."""
    return F.aggregate(F.col(found)["spans"], F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def telling_text(benchmark: DataFrame) -> DataFrame:
    """The texts of ``benchmark`` (item_id, text) whose occurrence alone shows that a document holds an item.

    These are all texts of at least ten words. A shorter one, such as the answer "yes",
    also occurs by chance and counts only next to its question: the longest text of the
    same item, with the answer before or behind it, or behind "A" or "Answer".
    """
    # Words as in split_words; A-Z are not lower case yet.
    n_words = F.regexp_count(F.col("text"), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct().withColumn("n_words", n_words)
    items = items.where("n_words > 0")
    questions = items.groupBy("item_id").agg(F.max(F.struct("n_words", "text")).alias("question"))
    answers = items.join(questions.where(F.col("question.n_words") < WINDOW), "item_id").where("text <> question.text")
    pairs = F.array(F.concat_ws(" ", "text", "question.text"),
                    *[F.concat_ws(word, "question.text", "text") for word in (" ", " A ", " Answer ")])
    return (items.where(F.col("n_words") >= WINDOW).select("item_id", "text")
            .union(answers.select("item_id", F.explode(pairs).alias("text"))))


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, found: str = "found") -> DataFrame:
    """Add column ``found``: where texts of ``benchmark`` (item_id, text) occur in each document's ``text``.

    ``found`` holds n_words, items (sorted ids, as strings, of items with a window
    in the text) and spans: merged runs of words inside windows, as word numbers
    and as character offsets of the original text. A window is ten consecutive
    words; an item of fewer words is one window. A column of that name is replaced.

    Null and empty texts have no words. Benchmark rows without words match
    nothing; one without an id is reported under the empty id. The benchmark goes
    to the tasks in blocks of bounded size; with several blocks the documents are
    scanned once for each.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    documents = documents.withColumn(found, F.lit(None).cast(f"struct<{FOUND_TYPE}>"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = documents.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])
        documents = documents.withColumn(found, _scanner(shared)(F.col("text").cast("string"), found))
        if block + 1 < blocks:
            documents = stored(documents, "scanned")
    return documents
