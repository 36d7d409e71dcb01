"""Token ids and counts of whole texts with public tokenizers.

Encoding is by far the dearest step, and most words recur, so texts are cut
where the tokenizer is certain to cut too, and the encodings of the pieces are
remembered. Documents of great length are encoded in overlapping chunks.
"""

from __future__ import annotations

import gc
import hashlib
import re
from array import array
from collections.abc import Callable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_PIECES, REMEMBERED_RUNS = 75_000, 150_000  # kept by a Python worker, about 40 MB
LONGEST_REMEMBERED = 100  # characters
HUGE = 65_536  # characters from which a document is encoded in chunks
CHUNK, OVERLAP = 32_768, 256


# How the two kinds of tokenizer split text of plain Latin letters, digits and signs into runs.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_RUNS = re.compile(rf"{CONTRACTIONS}|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")
BYTE_RUNS = re.compile(rf"{CONTRACTIONS}| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+")
PLAIN = re.compile(rf"(?!.*<\|)[!-~{LETTERS}]+| (?!.*<\|)[!-~{LETTERS}]+")
PLAIN_LINE = re.compile(rf"(?!.*<\|)[ -~{LETTERS}]+")
PROBE = "It's 12,5 % of Über-große Cafés, they'll say:\n(x=3)!!"
# Byte-level vocabularies write a byte as the character of that number if it is visible, else as one from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: b for b in VISIBLE} | {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class Remembered(dict):
    """Computes missing values itself and forgets the oldest half when there are too many."""

    def __init__(self, make: Callable, most: int):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str):
        value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                for old in list(islice(self, self.most // 2)):
                    del self[old]
            self[key] = value
        return value


def remembered_pieces(tokenizer: Tokenizer, runs: re.Pattern, lower: bool, value: Callable,
                      join: Callable) -> tuple[Remembered, Remembered | None]:
    """What pieces of text, and the runs in them, encode to: ``value`` of their ids.

    Pieces of plain Latin text are split into runs here, as most runs recur even in
    new pieces and only new runs go through the vocabulary. All other pieces, and all
    pieces of tokenizers that split differently, are encoded by the library. For such
    tokenizers there are no runs.
    """
    model = tokenizer.model

    def ids(run: str) -> list[int]:
        if not run.isascii() or run[0] == " ":
            run = run.encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in model.tokenize(run)]

    def split(piece: str) -> list[str]:
        return runs.findall(piece.lower() if lower else piece)

    known_runs = Remembered(lambda run: value(ids(run)), REMEMBERED_RUNS)
    probe = [w if lower or not i else " " + w for i, w in enumerate(PROBE.split())]
    splits_so = [i for w in probe for r in split(w) for i in ids(r)] == tokenizer.encode(
        " ".join(PROBE.split()), add_special_tokens=False).ids

    def encode(piece: str):
        if splits_so and PLAIN.fullmatch(piece):
            return join(map(known_runs.__getitem__, split(piece)))
        return value(tokenizer.encode(piece, add_special_tokens=False).ids)

    return Remembered(encode, REMEMBERED_PIECES), known_runs if splits_so else None


def vocabulary(spark: SparkSession, path: str) -> tuple:
    """A key for a tokenizer file and its broadcast content, so that only the calling machine needs the file."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    return hashlib.sha256(content.encode()).hexdigest(), spark.sparkContext.broadcast(content)


_encoders: dict = {}


def _encoder(shared, make: Callable):
    """One encoder per worker process, kept between tasks and jobs that use the same tokenizer."""
    digest, content = shared
    key = digest, make
    if key not in _encoders:
        _encoders.clear()
        tokenizer = Tokenizer.from_str(content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _encoders[key] = make(tokenizer)
    return _encoders[key]


def forget_encoders() -> None:
    """Give the memory of this worker's encoders back to the system, for stages that only move ids."""
    _encoders.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


def id_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from whole texts to their ids as packed 32-bit numbers.

    For tokenizers that drop white space.
    Such a tokenizer never joins text across a space or line feed, so the words
    between them can be encoded one by one. Lines of plain Latin text are split into
    runs at once, since there are fewer different runs than words.
    """
    pieces, runs = remembered_pieces(tokenizer, WORD_RUNS, True, lambda ids: array("I", ids).tobytes(), b"".join)

    def encode_line(line: str) -> bytes:
        if runs is not None and PLAIN_LINE.fullmatch(line):
            return b"".join(map(runs.__getitem__, WORD_RUNS.findall(line.lower())))
        return b"".join(map(pieces.__getitem__, line.split(" ")))

    def encode(texts: list[str]) -> list[bytes]:
        return [b"".join(map(encode_line, t.split("\n"))) for t in texts]

    return encode


SEVERAL_BLANKS = re.compile(r"\s\s")
BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")


def count_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[int]]:
    """Token counts of whole texts for byte-level tokenizers, which join a space to the word behind it.

    A single space between two other characters always begins a new run there,
    so texts are cut before such spaces and the counts of the pieces add up.
    """
    pieces, _ = remembered_pieces(tokenizer, BYTE_RUNS, False, len, sum)

    def cut(text: str) -> list[str]:
        if SEVERAL_BLANKS.search(text) or text[:1].isspace() or text[-1:].isspace():
            return BEFORE_WORD.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def encode(texts: list[str]) -> list[int]:
        return [sum(map(pieces.__getitem__, cut(t))) if len(t) < HUGE else count_in_chunks(tokenizer, t) for t in texts]

    return encode


def _boundaries(encoding, start: int, text: str) -> dict[int, int]:
    """Where runs begin in a chunk that starts at ``start``, with the number of tokens before each.

    The tokenizer reads left to right and keeps no state between runs, so two
    chunks that begin a run at the same character go on equally. The first run
    is left out, as the chunk's start may have cut it, and so are blank ones.
    """
    found, words, offsets = {}, encoding.word_ids, encoding.offsets
    for i in range(1, len(words)):
        at = start + offsets[i][0]
        if words[i] != words[i - 1] and offsets[i][0] > 0 and at < len(text) and not text[at].isspace():
            found.setdefault(at, i)
    return found


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Token count of a text of any length from overlapping chunks.

    Neighbouring chunks are spliced at a run that both begin at the same
    character. It must end before the left chunk's last run and before any
    special string that the chunk's end could have cut. If the overlap has no
    such place, it is widened, in the end by a larger left chunk.
    """
    special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    begin, end, counted, total = 0, min(chunk, len(text)), 0, 0
    left = encode(begin, end)
    while end < len(text):
        safe = {at: i for at, i in _boundaries(left, begin, text).items() if i >= counted}
        safe.pop(max(safe, default=None), None)
        width = overlap
        while width < end - begin:
            start = end - width
            right = encode(start, min(start + chunk, len(text)))
            ahead = _boundaries(right, start, text)
            common = [at for at in safe if at in ahead and at < end - special]
            if common and start + chunk > end:
                break
            width *= 2
        else:
            end = min(end + chunk, len(text))
            left = encode(begin, end)
            continue
        at = max(common)
        total += safe[at] - counted
        begin, end, left, counted = start, min(start + chunk, len(text)), right, ahead[at]
    return total + len(left.ids) - counted


def count_tokens(documents: DataFrame, tokenizer_path: str, name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of ``text`` without begin, end or padding tokens; null and empty texts have 0.

    ``tokenizer_path`` is a byte-level BPE file of the ``tokenizers`` library.
    Special strings inside a text count as the library counts them, as one token.
    A column called ``name`` is replaced; the others stay.
    """
    shared = vocabulary(documents.sparkSession, tokenizer_path)

    def count(text: pa.Array) -> pa.Array:
        return pa.array(_encoder(shared, count_encoder)(text.fill_null("").to_pylist()), pa.int64())

    return documents.withColumn(name, F.arrow_udf(count, "long")(F.col("text").cast("string")))
