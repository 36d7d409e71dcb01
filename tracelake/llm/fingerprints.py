"""Document fingerprints by Order MinHash, in plain Spark SQL functions.

A fingerprint holds the smallest k-mers of a text, here pairs of neighbouring words,
in the order in which they stand in the text. Neighbours in that order are hashed
together, so moved, cut or replaced passages change the fingerprint in proportion,
unlike plain MinHash, which only sees which words occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SELECTED = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although lambdas refer to it for every element."""
    return F.transform(F.array(value), use)[0]


def _value(kmer: Column, occurrence: Column) -> Column:
    """What decides whether an occurrence of a k-mer is among the smallest."""
    return F.when(occurrence == 1, kmer).otherwise(F.xxhash64(kmer, occurrence))


def _later(repeats: Column) -> Column:
    """(kmer, value) of all occurrences but first ones, from the sorted array that holds each once."""

    def runs(x: Column) -> Column:
        ends = F.concat(F.slice(x["starts"], 2, F.size(x["starts"])), F.array(F.size(x["sorted"])))
        return F.flatten(F.zip_with(x["starts"], ends, lambda a, b: F.transform(
            F.sequence(F.lit(2), b - a + 1), lambda o: F.struct(
                x["sorted"][a].alias("kmer"), _value(x["sorted"][a], o).alias("value")))))

    return _let(repeats, lambda s: F.when(F.size(s) == 0, F.array().cast("array<struct<kmer:long,value:long>>")).otherwise(
        _let(F.struct(s.alias("sorted"), F.filter(
            F.transform(s, lambda k, i: F.when((i == 0) | (k != s[F.greatest(i - 1, F.lit(0))]), i)),
            lambda i: i.isNotNull()).alias("starts")), runs)))


def _smallest(kmers: Column) -> Column:
    """The values of the ``SELECTED`` smallest occurrences, in text order."""

    def last(x: Column) -> Column:
        values = F.concat(x["first"], F.transform(x["later"], lambda o: o["value"]))
        return F.element_at(F.slice(F.sort_array(values), 1, SELECTED), -1)

    def in_text_order(x: Column) -> Column:
        """Each k-mer's occurrences are counted along the text; those not chosen drop out."""
        places = F.transform(x["found"], lambda k, i: F.struct(k.alias("kmer"), i.alias("place")))
        numbered = _let(places, lambda p: F.flatten(F.transform(F.array_distinct(x["found"]), lambda c: F.transform(
            F.filter(p, lambda q: q["kmer"] == c),
            lambda q, i: F.struct(q["place"].alias("place"), _value(c, i + 1).alias("value"))))))
        return F.transform(F.sort_array(F.filter(numbered, lambda p: p["value"] <= x["last"])), lambda p: p["value"])

    def found(x: Column) -> Column:
        repeated = F.array_distinct(F.transform(F.filter(x["later"], lambda o: o["value"] <= x["last"]),
                                                lambda o: o["kmer"]))
        return _let(F.struct(x["last"].alias("last"), repeated.alias("repeated")), lambda y: F.when(
            F.size(y["repeated"]) == 0, F.array_distinct(F.filter(kmers, lambda k: k <= y["last"]))).otherwise(
            _let(F.struct(y["last"].alias("last"), F.filter(kmers, lambda k: (k <= y["last"]) | F.array_contains(
                y["repeated"], k)).alias("found")), in_text_order)))

    ordered = _let(F.sort_array(kmers), lambda s: F.struct(
        F.slice(F.array_distinct(s), 1, SELECTED).alias("first"),
        _later(F.filter(s, lambda k, i: (i > 0) & (k == s[F.greatest(i - 1, F.lit(0))]))).alias("later")))
    return _let(ordered, lambda x: _let(F.struct(x["later"].alias("later"), last(x).alias("last")), found))


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text as an array of up to 64 numbers; a null or blank text has none."""
    text = F.trim(F.coalesce(text.cast("string"), F.lit("")))
    kmers = _let(F.transform(F.split(text, r"[ \t-\r]+"), lambda w: F.xxhash64(w)), lambda h: F.zip_with(
        h, F.slice(h, 2, F.size(h)), lambda a, b: F.xxhash64(a, b)))
    pairs = _let(_let(kmers, _smallest), lambda c: F.zip_with(
        c, F.slice(c, 2, SELECTED), lambda a, b: F.xxhash64(a, b)))
    return F.when(text == "", F.array().cast("array<long>")).otherwise(pairs)


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints that is equal, from 0 to 1; two empty texts are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(
        2.0 * common / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))))
