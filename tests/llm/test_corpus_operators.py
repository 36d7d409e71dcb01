"""Corpus operators against plain-Python versions, on small tables that hold odd rows."""

import gzip
import hashlib
import os
import random
import re
import zlib
from base64 import b32encode

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelake.llm.components import components
from tracelake.llm.decontamination import find_benchmark_text, n_hit
from tracelake.llm.fingerprints import likeness, order_minhash
from tracelake.llm.language import identify_language, train
from tracelake.llm.line_templates import drop_recurring_lines
from tracelake.llm.long_repeats import remove_long_repeats
from tracelake.llm.near_duplicates import BLOCK_DOCUMENTS, dealt, near_duplicates
from tracelake.llm.packing import Schedule, pack
from tracelake.llm.page_text import left_over, page_lines, page_text, unshared
from tracelake.llm.stages import drop_boilerplate, drop_contaminated, keep_known_languages, keep_one_of_each_group
from tracelake.llm.tables import with_next
from tracelake.llm.tokens import count_in_chunks, count_tokens
from tracelake.llm.warc import read_archives, records, write_archives
from tracelake.session import run_dir

DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, found string, kept string, n_lines int, "
             "n_dropped int, n_tokens int, language string, place long, _id long")
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def words(rng, n):
    return [rng.choice("aeiou") + rng.choice("bcdfg") + rng.choice(["", "na", "ti", "É", ",", "12"]) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, shared passages, null, empty, blank, short and very long ones."""
    rng = random.Random(5)
    base, passage = words(rng, 300), words(rng, 70)
    out = [" ".join(base), " ".join(base), " ".join(base[:280] + words(rng, 20)), None, "", " \t\n ", "one", "two  words",
           " ".join(words(rng, 40) + passage + words(rng, 30)), " ".join(passage + words(rng, 90)), "same " * 300,
           "same " * 200, " ".join(words(rng, 30_000)), "x" * 70_000]
    return [*out, *("\n".join([f"Printed on page {i} of the daily report", " ".join(words(rng, 60))]) for i in range(8))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else None, 0, "x", "x", 1, 1, 1, "x", 1, 1)
            for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, *rows[8][1:]), (None, None, *rows[3][2:])], DOCUMENTS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] is not None}


def blank_split(text, lower=False):
    text = (text or "").translate({i: i + 32 for i in range(65, 91)}) if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_every_operator_takes_an_empty_table(spark, documents):
    none = documents.limit(0)
    results = [near_duplicates(none), remove_long_repeats(none), drop_recurring_lines(none),
               find_benchmark_text(none, none.withColumnRenamed("doc_id", "item_id")),
               identify_language(none, train(none), F.col("lang"), F.col("source")),
               page_text(none.select(F.col("doc_id").alias("page_id"), F.lit("").alias("url"), F.col("text").alias("html")))]
    if TOKENIZERS:
        results += [count_tokens(none, f"{TOKENIZERS}/byte_bpe_50k.json"), pack(none, f"{TOKENIZERS}/word_bpe_49k.json", 2)]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_duplicates_equal_brute_force(documents, texts):
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := blank_split(t, True)) else set() for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = by_id(near_duplicates(documents))
    assert {i: (r["component_id"], r["n_shingles"], r["kept"]) for i, r in found.items()} == {
        i: (root[i], len(s), root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(documents).where("doc_id IS NULL AND kept").count() == 2


def test_blocks_of_large_groups_are_bounded_and_all_meet(spark):
    grouped = spark.range(9000).select(F.lit(0).cast("long").alias("group"), F.col("id").alias("doc_id"),
                                       F.lit(20).cast("long").alias("n_shingles"))
    tasks = {}
    for r in dealt(grouped).collect():
        tasks.setdefault((r["low"], r["high"]), set()).add(r["doc_id"])
    assert max(map(len, tasks.values())) < 2.2 * BLOCK_DOCUMENTS
    met = np.zeros((9000, 9000), bool)
    for ids in tasks.values():
        met[np.ix_(list(ids), list(ids))] = True
    assert met.all()


def test_long_repeats_equal_brute_force(documents, texts):
    first = {}
    split = [blank_split(t) for t in texts]
    for i, w in enumerate(split):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    found = by_id(remove_long_repeats(documents))
    for i, w in enumerate(split):
        drop = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        assert tuple(found[i]["kept"]) == (" ".join(x for k, x in enumerate(w) if k not in drop), len(w), len(drop))


def test_recurring_lines_with_fields_go_and_copies_stay(documents, texts):
    found = by_id(drop_recurring_lines(documents))
    for i, text in enumerate(texts):
        left = text.partition("\n")[2] if text and text.startswith("Printed") else text
        assert (found[i]["text"], found[i]["n_dropped"]) == (left, int(left != text))


def test_boilerplate_goes_however_large_its_share_but_copies_count_once(spark):
    rng = random.Random(8)
    frame = [" ".join(words(rng, 12)) for _ in range(2)]
    own = [" ".join(words(rng, 10)) for _ in range(6)]
    article = "\n".join(" ".join(words(rng, 20)) for _ in range(3))
    rows = [(i, "\n".join([frame[0], text, frame[1]])) for i, text in enumerate(own)] + [(10 + i, article) for i in range(7)]
    found = by_id(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in range(6)] == own
    assert all(found[10 + i]["text"] == article for i in range(7))


@pytest.mark.parametrize("names, places", [(400, 400), (20, 20), (20, 400)])
def test_rare_and_frequent_fields_are_recognised(spark, names, places):
    rng = random.Random(6)
    own = [" ".join(words(rng, 15)) for _ in range(400)]
    line = "This story was written by Name{} from Place{} for our readers"
    letters = str.maketrans("0123456789", "abcdefghij")  # words with digits are fields anyway
    rows = [(i, text + "\n" + line.format(i % names, i // 20 % places if names == places == 20 else i % places).translate(letters))
            for i, text in enumerate(own)]
    found = by_id(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in range(400)] == own


def test_steps_keep_columns_of_any_name_and_one_row_of_each_document(spark, documents, texts):
    kept = keep_one_of_each_group(spark, documents, "").where("doc_id IS NOT NULL")
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and kept.columns == documents.columns and set(ids) & set(range(6)) == {0, 3, 4, 5}
    before = by_id(documents)
    for step in (drop_boilerplate, keep_known_languages):
        found = step(spark, documents, "")
        assert found.columns == documents.columns
        for i, r in by_id(found).items():
            assert (r["found"], r["n_lines"], r["language"], r["place"]) == tuple(before[i][c] for c in (
                "found", "n_lines", "language", "place")) and r["n_chars"] in (before[i]["n_chars"], r["text"] and len(r["text"]), None)


def test_lines_recur_in_texts_of_any_lengths_but_not_in_copies(spark):
    rng = random.Random(10)
    notice, quote = (" ".join(words(rng, 12)) for _ in range(2))
    own = [" ".join(words(rng, 8 * 2 ** i)) for i in range(9)]
    rows = [(10 * i + copy, f"{text}\n{notice}") for i, text in enumerate(own) for copy in range(3)]
    # Four articles of very different lengths quote the same line, and each has copies: too few to call it boilerplate.
    quoting = [" ".join(words(rng, 30 * 3 ** i)) for i in range(4)]
    rows += [(100 + 10 * i + copy, f"{text}\n{quote}") for i, text in enumerate(quoting) for copy in range(4)]
    found = by_id(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i, _ in rows] == [own[i // 10] if i < 100 else text for i, text in rows]


def test_short_boilerplate_goes_and_blank_lines_stay(spark):
    rng = random.Random(9)
    own = ["\n \n".join(" ".join(words(rng, 15)) for _ in range(2)) for _ in range(12)]
    rows = [(i, f"{text}\nAll rights reserved 2024" + ("\nSeldom said" if i < 6 else "")) for i, text in enumerate(own)]
    found = by_id(drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[i]["text"] for i in range(12)] == [text + ("\nSeldom said" if i < 6 else "") for i, text in enumerate(own)]


def test_benchmark_text_is_found_with_offsets(spark, documents, texts):
    items = [("q1", texts[8][150:260]), ("q2", "ONE!"), ("q3", None), ("q4", "--"), (None, texts[9][-80:]), ("q1", texts[8][150:260])]
    found = find_benchmark_text(documents, spark.createDataFrame(items, "item_id string, text string"))
    rows = by_id(found.withColumn("n_hit", n_hit()))
    assert rows[6]["found"]["items"] == ["q2"] and rows[6]["n_hit"] == 1
    assert rows[8]["found"]["items"] == ["q1"] and rows[9]["found"]["items"][0] == ""
    span = rows[8]["found"]["spans"][0]
    assert texts[8][span["start"]:span["stop"]].strip(" ,") in items[0][1] and span["last"] - span["first"] + 1 == rows[8]["n_hit"]
    assert rows[3]["found"]["n_words"] == 0 and rows[3]["n_hit"] == 0


def test_short_answers_alone_do_not_drop_documents(spark):
    # Made-up questions and documents.
    long = "which of the two rivers that meet in the old town is longer"
    items = [(1, "What is the capital of France?"), (1, "Paris"), (2, long), (2, "yes"), (3, "no")]
    texts = ["She moved to Paris, yes, and no further.", "yes " * 12, "Q: What is the capital of France? A: Paris.",
             "What is the capital of France, they asked.", f"Tell me {long}!", "Paris: what is the capital of France", None]
    folder = run_dir(spark, "test-benchmark")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(by_id(drop_contaminated(spark, documents, folder))) == [0, 1, 3, 6]


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(3)
    text = words(rng, 600)
    pairs = [(" ".join(text), " ".join(text[:450] + words(rng, 150))), (" ".join(text), " ".join(words(rng, 600))),
             (" ".join(text), " ".join(rng.sample(text, 600))), ("a " * 500, "a " * 500), ("", None), ("", "a")]
    df = spark.createDataFrame(pairs, "a string, b string")
    near, other, shuffled, same, empty, half = [r[0] for r in df.select(likeness(
        order_minhash(F.col("a")), order_minhash(F.col("b")))).collect()]
    assert near > 0.5 and max(other, shuffled) < 0.2 and same == 1 and empty == 1 and half == 0


@needs_tokenizers
def test_token_counts_and_chunks_equal_the_library(documents, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    size = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {i: r["n_tokens"] for i, r in by_id(count_tokens(documents, path)).items()} == size
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choice(["a", "B", " ", "  ", "\n", "'s", "é", "1", "<|endoftext|>", "!"]) for _ in range(90))
        assert count_in_chunks(library, text, 40, 8) == len(library.encode(text, add_special_tokens=False).ids)


@needs_tokenizers
def test_packing_is_whole_and_without_gaps(documents, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pieces = [r for r in pack(documents, path, 2, targets={"hot": 0.7, "": 0.3}).collect()]
    for i in range(4, len(texts)):
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert zlib.crc32(b"".join(r["tokens"] for r in own)) == zlib.crc32(ids)
    at = 0
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["sequence_id"] * 4096 + r["offset"] == at
        at += r["length"]


def test_every_window_holds_the_target_mixture():
    schedule = Schedule([500_000, 300_000, 200_000], [5, 3, 2])
    filled = np.zeros((245, 3))
    for queue, total in enumerate((500_000, 300_000, 200_000)):
        for place, size in schedule.parts(queue, 0, total):
            here = min(size, 4096 - place % 4096)
            filled[place // 4096, queue] += here
            filled[min(place // 4096 + 1, 244), queue] += size - here
    assert abs(filled[:-1] / 4096 - [0.5, 0.3, 0.2]).max() < 0.01


@pytest.mark.parametrize("compress", [True, False])
def test_archives_round_trip_and_salvage(spark, compress):
    # Made-up pages; the damage further down is done on purpose.
    html = ["<p>%s</p>" % ("é" * 200), "short", None, "short", "<p>%s</p>" % ("é" * 200), "x\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(9 - i, f"http://a b/{i}\n", h) for i, h in enumerate(html)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    folder = run_dir(spark, "test-archives")
    write_archives(pages.coalesce(1), folder, compress=compress)
    found = read_archives(spark, folder)
    assert found.where("damaged").count() == 0
    whole = {r["headers"]["warc-record-id"]: r for r in found.collect()}
    assert whole["<urn:page:9>"]["headers"]["warc-refers-to"] == "<urn:page:5>" and len(whole) == 7
    assert whole["<urn:page:5>"]["payload"].decode() == html[0] and whole["<urn:page:4>"]["payload"].decode() == html[5]
    data = spark.read.format("binaryFile").load(folder).first()["content"]
    spans = [(a, b) for a, b, _, _ in records(data)]
    broken = bytearray(data)
    broken[spans[1][0]:spans[1][0] + 28] = b"\0" * 28
    left = list(records(bytes(broken) + b"garbage"))
    gaps = [(a, b) for a, b, headers, _ in left if headers is None]
    assert gaps[-1] == (len(data), len(data) + 7) and spans[1] in gaps
    assert [(a, b) for a, b, headers, _ in left if headers is not None] == [s for s in spans if s != spans[1]]


HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
SHA1 = "sha1:" + b32encode(hashlib.sha1(b"<p>crawled</p>").digest()).decode()


@pytest.mark.parametrize("headers, block, whole", [
    ([f"WARC-Payload-Digest: {SHA1}"], HTTP + b"<p>crawled</p>", True),
    ([f"WARC-Payload-Digest: {SHA1}"], HTTP + b"<p>crAwled</p>", False),
    ([f"WARC-Payload-Digest: {SHA1}"], HTTP[:-2] + b"Transfer-Encoding: chunked\r\n\r\ne\r\n<p>crawled</p>\r\n0\r\n\r\n", True),
    ([f"WARC-Payload-Digest: {SHA1}", "WARC-Truncated: length"], HTTP + b"<p>cra", True),
    (["WARC-Block-Digest: sha256:" + hashlib.sha256(HTTP).hexdigest(), f"WARC-Payload-Digest: {SHA1}"], HTTP, True),
    (["WARC-Block-Digest: sha256:" + hashlib.sha256(HTTP).hexdigest()], HTTP.lower(), False),
    (["WARC-Payload-Digest: blake3:00"], HTTP, True),
])
def test_digests_of_crawled_pages(headers, block, whole):
    # A made-up record as crawlers write it, with the HTTP headers in front of the page.
    lines = ["WARC/1.0", "WARC-Type: response", "Content-Type: application/http; msgtype=response", *headers,
             f"Content-Length: {len(block)}", "", ""]
    record = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    for data in (record, gzip.compress(record)):
        (start, stop, found, payload), = records(data)
        assert (start, stop, found is not None) == (0, len(data), whole)
        assert payload == (block if whole else None)


def test_page_text_by_article_and_by_difference(spark):
    page = "<html><body><nav>Menu</nav><div class='cookie-notice'>ok</div>{}<footer>f</footer></body></html>"
    rows = [(1, "http://h/a/1", page.format("<article><h1>T &amp; U</h1><p>a <b>b</b>\n c<script>x</script></p></article>")),
            (2, "http://h/b/1", page.format("<div>Home</div><p>first</p><div>All rights</div>")),
            (3, "http://h/b/2", page.format("<div>Home</div><p>second</p><div>All rights</div>")),
            (4, "http://other/", page.format("<p>alone<p>here")), (5, None, None), (6, "http://h/b/3", "")]
    found = {r["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & U\na b c", 2: "first", 3: "second", 4: "alone\nhere", 5: "", 6: ""}
    assert unshared(["a", "b", "c"], ["b", "x"]) == ["a", "c"]


def test_pages_are_compared_with_other_content(spark):
    page, article = "<div>Home</div><p>{}</p><div>All rights</div>", "<article><p>{}</p><p>Read more</p></article>"
    rows = [(1, "http://h/a?x=1", page.format("first")), (2, "http://h/a?x=2", page.format("first")),
            (3, "http://h/b", page.format("second")), (4, "http://i/a", page.format("copied")), (5, "http://i/b", page.format("copied")),
            (6, "http://j/a", article.format("a long first text")), (7, "http://j/b", article.format("a long second text"))]
    found = {r["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    # What two marked articles share, such as a quotation, is text of both.
    assert found == {1: "first", 2: "first", 3: "second", 4: "Home\ncopied\nAll rights", 5: "Home\ncopied\nAll rights",
                     6: "a long first text\nRead more", 7: "a long second text\nRead more"}


def test_pages_with_articles_are_compared_too(spark):
    # Made-up pages: a teaser marked as an article stands on every page, and both stories quote the same sentence.
    page = ("<nav>Menu</nav><main><h2>News</h2><article><p>{}</p><p>A quoted sentence</p></article>"
            "<article><h3>Our offer</h3><p>Buy now</p></article></main><footer>{}</footer>")
    rows = [(1, "http://h/a", page.format("first story", "x")), (2, "http://h/b", page.format("second story", "y")),
            (3, "http://i/a", page.format("alone", "z")),
            (4, "http://j/a", "<nav>Menu</nav><p>open text</p>"), (5, "http://j/b", "<p>Menu</p><p>other text</p>")]
    found = {r["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "first story\nA quoted sentence", 2: "second story\nA quoted sentence",
                     3: "News\nalone\nA quoted sentence\nOur offer\nBuy now", 4: "open text", 5: "other text"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(500):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        left = left_over(a, b)
        rest = iter(b)
        assert len(a) - len(left) == longest[-1][-1] and all(x in rest for i, x in enumerate(a) if i not in left)


@pytest.mark.parametrize("html, text", [
    ("<body class='has-sidebar'><article>a</article></body>", "a"),
    ("<div id='search-results'><article>a</article></div><div class='ad'>x</div>", "a"),
    ("<article class='post has-comments'><p>a</p><div class='comments'>x</div></article>", "a"),
    ("<article>a</article><div class='comments'><article>x</article></div>", "a"),
    ("<div class='widget'><p class='ad'>x</p><article>a<p class='share'>x</p></article></div>", "a"),
    ("<article><p class='notice'>x<p>a<p>b</article>", "a\nb"),
    ("<article><ul><li class='share'>x<li>a<ul><li class='ad'>y</ul>b</ul></article>", "a\nb")])
def test_frame_names_do_not_hide_the_article(html, text):
    assert "\n".join(line for _, line in page_lines(html)) == text


def test_language_on_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"xx": ["ka", "lo", "mi"], "yy": ["ent", "sch", "ung"]}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang]) for _ in range(3)) for _ in range(30))

    rows = [(i, text(lang), lang, "h") for i, lang in enumerate(["xx", "yy"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    held = spark.createDataFrame([(i, text(lang), lang, None if i % 2 else "yy", "new") for i, lang in enumerate(
        ["xx", "yy"] * 20)] + [(99, "123 --", "xx", "xx", "h"), (98, None, "xx", None, None)],
        "doc_id long, text string, truth string, declared string, source string")
    found = by_id(identify_language(held, train(df), F.col("declared"), F.col("source"), F.lit("com")))
    assert found.pop(99)["language"] == found.pop(98)["language"] == "und"
    assert all(r["language"] == r["truth"] for r in found.values())


def test_every_declared_language_gets_a_model(spark):
    rows = [(i, f"text {i}", "xx" if i % 500 else "yy") for i in range(1, 2001)] + [(0, "rare", "zz")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(df, rows=3)
    assert list(model) == ["xx", "yy", "zz"]
    again = train(df.repartition(7), rows=3)
    assert all((model[k] == again[k]).all() for k in model)


def test_neighbours_and_components(spark):
    ids = spark.range(0, 1000, 7).repartition(5)
    assert all(r["next"] is None or r["next"]["id"] == r["id"] + 7 for r in with_next(ids, ["id"]).collect())
    edges = spark.createDataFrame([(i + 1, i) for i in range(40) if i != 20] + [(5, 5)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(edges, "a", "b").collect()} == {i: 0 if i <= 20 else 21 for i in range(41)}
