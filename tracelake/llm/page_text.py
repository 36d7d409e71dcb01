"""Main text of web pages: what a page doesn't share with the nearest page of its host.

Every page is cut into lines, one per block, menus and footers included, and compared
with the page of nearest address and different content on the same host: lines that both
have in the same order are the site's frame and are deleted. An article with lines of its
own stays whole: what another page has too is a quotation or a standing phrase there. An
article with shared lines only, such as a teaser on every page, is frame. Tags are further
evidence: lines inside menus, headers, forms and the like are no text, nor are those
outside the articles of a page that marks any.
"""

from __future__ import annotations

import re
from collections.abc import Hashable, Sequence
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.llm.tables import stored, with_next

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "object", "math"}
FRAME = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
ARTICLE = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Names of classes, ids and roles that mark a part as not the article's text.
FRAME_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|"
                         r"modal|menu|nav\w*|breadcrumbs?|sidebar|widget|header|footer|comments?|replies|reply|disqus|"
                         r"share|social|related|newsletter|subscribe|login|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
# Elements that close an open paragraph, and those that close an open one of their kind, up to the container.
ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main",
          "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
P_HOLDERS = {"table", "td", "th", "caption", "button"}
BLANK = re.compile(r"\s+")
FRAMED, OPEN = -1, 0  # instead of the number of an article


def page_lines(html: str, framed: bool = False) -> list[tuple[int, str]]:
    """The blocks of a page as (number of its article or OPEN, line); with ``framed`` also those of its frame, as FRAMED.

    An article inside another belongs to it, one inside the page's main part has its own number. Tags say what is frame, and so do names of classes, ids and roles. Such a name says
    nothing on the page's body or an article. On an element around an article it counts
    only if the page has another article outside, as comments and teasers are articles too.
    """
    lines: list[tuple[int, str, int]] = []
    stack: list[tuple[str, bool, int, int]] = []  # name, inside the frame, number of the article, innermost frame name
    words: list[str] = []
    frame, article, articles = False, OPEN, 0
    divided = {OPEN}  # numbers of parts whose articles count on their own
    named = 0  # number of the innermost element with a frame name, 0 for none
    outer = [0]  # for each such element, the next one around it
    around: set[int] = set()  # those that hold an article
    at, end = 0, len(html)

    def close_block() -> None:
        line = BLANK.sub(" ", unescape("".join(words))).strip()
        if line:
            lines.append((FRAMED if frame else article, line, named))
        words.clear()

    def leave(depth: int) -> None:
        """Close all elements from ``depth`` on."""
        nonlocal frame, article, named
        del stack[depth:]
        now = stack[-1][1:] if stack else (False, OPEN, 0)
        if now != (frame, article, named):
            close_block()
            frame, article, named = now

    def close_open(names: set[str], holders: set[str]) -> None:
        """Close the innermost open element of ``names`` inside the innermost of ``holders``."""
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                return leave(depth)
            if stack[depth][0] in holders:
                return

    while at < end:
        tag = TOKEN.search(html, at)
        words.append(html[at:tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.group(1), (tag.group(2) or "").lower(), tag.group(3) or ""
        if not name:
            continue
        if name == "br":
            words.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if closing:
            close_open({name}, set())
            continue
        if name in ENDS:
            close_open(*ENDS[name])
        if name in ENDS_P:
            close_open({"p"}, P_HOLDERS)
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if name in VOID or rest.endswith("/"):
            continue
        names = " ".join(filter(None, (x for m in ATTRIBUTE.findall(rest) for x in m))) if "=" in rest else ""
        mark, inside = named, article
        if name in ARTICLE:
            around.add(named)
            if article in divided:
                inside = articles = articles + 1
                if name == "main":
                    divided.add(inside)
        elif names and name not in ("html", "body") and FRAME_NAMES.search(names):
            mark = len(outer)
            outer.append(named)
        now = (frame or (name in FRAME and not (name == "header" and article)), inside, mark)
        if now != (frame, article, named):
            close_block()
        stack.append((name, *now))
        frame, article, named = now
    close_block()
    shown = {0}
    if not any(part > OPEN and not mark for part, _, mark in lines):
        for mark in range(len(outer) - 1, 0, -1):
            if mark in around:
                around.add(outer[mark])
        for mark in range(1, len(outer)):
            if mark in around and outer[mark] in shown:
                shown.add(mark)
    parts = [(part if mark in shown else FRAMED, line) for part, line, mark in lines]
    return parts if framed else [(part, line) for part, line in parts if part != FRAMED]


def left_over(lines: Sequence[Hashable], other: Sequence[Hashable]) -> list[int]:
    """Places in ``lines`` outside a longest common subsequence with ``other``.

    Row by row of the usual table, each held as one number with a bit per line.
    """
    begin, end = 0, 0
    least = min(len(lines), len(other))
    while begin < least and lines[begin] == other[begin]:
        begin += 1
    while end < least - begin and lines[-1 - end] == other[-1 - end]:
        end += 1
    inner, known = range(begin, len(lines) - end), set(other[begin:len(other) - end])
    places = [i for i in inner if lines[i] in known]
    has: dict[Hashable, int] = {}
    for bit, i in enumerate(places):
        has[lines[i]] = has.get(lines[i], 0) | 1 << bit
    every = (1 << len(places)) - 1
    rows = [every]
    for line in other[begin:len(other) - end]:
        if line in has:
            row, match = rows[-1], rows[-1] & has[line]
            rows.append((row + match | row - match) & every)
    shared, column, row = set(), len(places) - 1, len(rows) - 1
    while column >= 0 and row > 0:
        if rows[row] >> column & 1:
            column -= 1
        elif rows[row - 1] >> column & 1:
            shared.add(places[column])
            column, row = column - 1, row - 1
        else:
            row -= 1
    return [i for i in inner if i not in shared]


def unshared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence with ``other``."""
    return [lines[i] for i in left_over(lines, other)]


def _split(html: pa.Array) -> pa.Array:
    """The lines that may be text, the hashes of all lines, and for each the number of its article, OPEN or FRAMED."""
    rows = []
    for page in html:
        lines = page_lines(page.as_py() or "", framed=True)
        codes = [int.from_bytes(blake2b(line.encode(), digest_size=8).digest(), "big", signed=True) for _, line in lines]
        marked = any(part > OPEN for part, _ in lines)
        parts = [FRAMED if marked and part == OPEN else part for part, _ in lines]
        own = [i for i, part in enumerate(parts) if part != FRAMED]
        rows.append({"lines": [lines[i][1] for i in own], "own": [codes[i] for i in own], "codes": codes, "parts": parts})
    return pa.array(rows, pa.struct([("lines", pa.list_(pa.string())), ("own", pa.list_(pa.int64())),
                                     ("codes", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32()))]))


def frame_lines(codes: list[int], parts: list[int], others: list[list[int]]) -> list[int]:
    """Places, among the lines that may be text, of those that the nearest of ``others`` shows to be frame.

    An article with a line of its own is kept whole. A page that leaves nothing is an
    excerpt or a longer version, not another text.
    """
    own = [i for i, part in enumerate(parts) if part != FRAMED]
    for other in others:
        if left := set(left_over(codes, other)).intersection(own):
            articles = {parts[i] for i in left} - {OPEN}
            return [place for place, i in enumerate(own) if i not in left and parts[i] not in articles]
    return []


def _settle(codes: pa.Array, parts: pa.Array, others: pa.Array) -> pa.Array:
    return pa.array([frame_lines(*row) for row in zip(codes.to_pylist(), parts.to_pylist(), others.to_pylist())], pa.list_(pa.int32()))


def page_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url and text, the main text of ``html`` with one line per block.

    Character references are decoded and white space inside a block is one space.
    Lines shared with the page of nearest path and different content on the same host
    are deleted; a page without such a neighbour keeps them. An article with lines of its
    own keeps the shared ones too. Null and empty pages have an empty text. Pages of a host
    with equal content are compared as one.
    """
    parts = F.arrow_udf(_split, "lines array<string>, own array<long>, codes array<long>, parts array<int>")
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://|[?#].*$", "")
    split = stored(pages.select("page_id", "url", address.alias("path"), parts(F.col("html").cast("string")).alias("parts"))
                   .select("page_id", "url", "path", F.lower(F.substring_index("path", "/", 1)).alias("host"), "parts.*")
                   .withColumn("content", F.when(F.size("own") > 0, F.xxhash64("host", "own"))).drop("own"), "pages")
    # The copy with the first address stands for all pages of equal content.
    first = F.min(F.struct("path", "codes", "parts"))
    contents = stored(split.where("content IS NOT NULL").groupBy("host", "content").agg(first.alias("page"))
                      .select("host", "content", "page.*"), "contents")
    near = stored(with_next(contents.select("host", "path", "content"), ["host", "path", "content"]), "neighbours")
    common = F.length(F.regexp_extract(F.concat_ws("\n", "path", "next.path"), r"^(.*).*\n\1", 1))
    pairs = near.where("next.host = host").select("content", F.col("next.content").alias("other"), common.alias("common"))
    both = pairs.union(pairs.select("other", "content", "common"))
    theirs = contents.select(F.col("content").alias("other"), F.col("codes").alias("theirs"))
    others = (both.join(theirs, "other").groupBy("content")
              .agg(F.sort_array(F.collect_list(F.struct("common", "other", "theirs")), asc=False)["theirs"].alias("others")))
    frame = F.arrow_udf(_settle, "array<int>")("codes", "parts", "others")
    frames = stored(contents.join(others, "content").select("content", frame.alias("frame")).where("size(frame) > 0"), "frames")
    text = F.filter("lines", lambda line, i: ~F.array_contains("frame", i))
    return (split.join(frames, "content", "left").select(
        "page_id", "url", F.array_join(F.when(F.col("frame").isNull(), F.col("lines")).otherwise(text), "\n").alias("text")))
