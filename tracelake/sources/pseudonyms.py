"""Access-log lines without the identity of clients and what they searched for."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.sources.access_log import accepted, parse_access_lines

CLIENT_KEYS = ("remote_addr", "remote_user")
ADDRESS_KEYS = ("request", "http_referer")
UNNAMED = ("", "-")

_JSON = json.JSONDecoder(strict=False)
_BEFORE_KEY = re.compile(r"\s*[{,]?\s*")
_BEFORE_VALUE = re.compile(r"\s*:\s*")


def change_texts(line: str, change: Callable[[str, str], str]) -> str:
    """A JSON object with ``change(key, text)`` in place of its top-level texts; all else keeps its spelling."""
    parts, copied = [], 0
    at = _BEFORE_KEY.match(line).end()
    while line.startswith('"', at):
        key, at = _JSON.raw_decode(line, at)
        begin = _BEFORE_VALUE.match(line, at).end()
        value, end = _JSON.raw_decode(line, begin)
        new = change(key, value) if isinstance(value, str) else value
        if new != value:
            parts += [line[copied:begin], json.dumps(new)]
            copied = end
        at = _BEFORE_KEY.match(line, end).end()
    return "".join([*parts, line[copied:]])


def pseudonymise(lines: DataFrame, secret: str) -> DataFrame:
    """Lines that load as access log (file, line_no, line) with clients and search terms hidden.

    Client addresses and user names become ``c-`` and 16 hex digits of a keyed SHA-256: equal
    ones stay equal, so that clients and visits can still be counted, and nobody can find them
    by trial without the secret. Requests and referrers lose their query strings. Lines that
    don't load are left out, as nobody can tell what they hold; repeated lines stay repeated.
    """
    def hidden(key: str, text: str) -> str:
        if key in CLIENT_KEYS and text not in UNNAMED:
            return "c-" + hashlib.sha256((secret + text).encode("utf-8", "surrogatepass")).hexdigest()[:16]
        return re.sub(r"\?[^ ]*", "", text) if key in ADDRESS_KEYS else text

    @F.pandas_udf("string")
    def cleaned(batch: pd.Series) -> pd.Series:
        return batch.map(lambda line: change_texts(line, hidden))

    return accepted(parse_access_lines(lines.select("file", "line_no", "line"))).select(
        "file", "line_no", cleaned("line").alias("line"))
