"""Every column of the ready-made corpus jobs against plain-Python versions, on small tables that hold odd rows."""

import os
import random
import re
import zlib
from array import array
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from tracelake.llm import queries

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
LOWER = {i: i + 32 for i in range(65, 91)}
ITEMS = [("long", "Which Of the two trains, leaving at 9 and at 10, arrives first at the sea?"), ("short", "blue Whale"),
         ("twice", "blue whale"), ("absent", "nothing like this occurs anywhere"), ("blank", " ?! "), ("none", None)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: benchmark items whole and in part, shared and repeated passages, empty and very long ones."""
    rng = random.Random(11)

    def words(n):
        return " ".join(rng.choice("abcdefgh") + rng.choice(["ÄR", "on", "ist", "7", "e,"]) for _ in range(n))

    passage, question = words(75), ITEMS[0][1]
    return [passage, f"{words(20)} {passage}\n{words(5)}", f"{passage}\t{passage}", None, "", " \n ", "A BLUE-WHALE, blue\nwhale",
            f"{words(9)} {question.upper()} {words(9)}", " ".join(question.split()[:11]), " ".join(question.split()[:5]),
            words(9000) + " blue whale", passage[:200], "same " * 120, "same " * 51, "<|endoftext|> x  y"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(3 * i, t, "web" if i % 3 else None) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows_of(found, *columns):
    return sorted(tuple(r) for r in found.select(*columns).collect())


def test_benchmark_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    expected = []
    for i, text in enumerate(texts):
        found, hit, items = words(text), set(), set()
        for item, item_text in ITEMS:
            item_words = words(item_text)
            size = min(10, len(item_words))
            windows = {tuple(item_words[k:k + size]) for k in range(len(item_words) - size + 1)} if size else set()
            for k in range(len(found) - size + 1):
                if tuple(found[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    items.add(item)
        expected.append((3 * i, len(found), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert {e[3] for e in expected} >= {0, 1, 2}
    assert rows_of(queries.benchmark_contamination(spark, folder),
                   "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_documents_without_long_repeats(spark, folder, texts):
    seen, expected = set(), []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        removed = {k + j for k, w in enumerate(windows) if w in seen for j in range(50)}
        seen |= set(windows)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        expected.append((3 * i, len(words), len(removed), sha256(kept.encode()).hexdigest()))
    assert sum(e[2] > 0 for e in expected) >= 3
    assert rows_of(queries.documents_without_long_repeats(spark, folder),
                   "doc_id", "n_words", "n_removed", "kept_sha256") == expected


@needs_tokenizers
def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {3 * i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    pieces = rows_of(queries.packed_sequences(spark, folder), "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens",
                     "ids_crc32")
    filled, place = {d: 0 for d in ids}, 0
    for sequence, offset, doc, start, length, doc_tokens, checksum in pieces:
        assert sequence * 4096 + offset == place and offset + length <= 4096 and doc_tokens == len(ids[doc])
        assert checksum == zlib.crc32(array("I", ids[doc][start:start + length]).tobytes())
        filled[doc] += length
        place += length
    assert filled == {d: len(x) for d, x in ids.items()}


@needs_tokenizers
def test_document_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert rows_of(queries.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (3 * i, len((t or "").encode()), n, n > 1024) for i, (t, n) in enumerate(zip(texts, counts))]
