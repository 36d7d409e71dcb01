"""Reading recorded telemetry archives (``.tar.gz`` with ``traces.json``, ``logs.json``, ``metrics.json``).

Gzip streams cannot be split, so each archive is read by one task: Spark's
``binaryFile`` source lists the archives, and ``mapInPandas`` unpacks each one
with the standard ``tarfile`` module, emitting one row per line of every
regular-file member. The result has the shape of the ``otlp_payloads`` table
(archive, member, line_no, payload) and is repartitioned before decoding, so
the parse itself spreads over the cluster. Work grows with the number of
archives; a recording split into many archives reads in parallel.
"""

from __future__ import annotations

import io
import os
import tarfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.tables import OTLP_PAYLOADS

SIGNAL_MEMBERS = ("traces.json", "logs.json", "metrics.json")


def _unpack(batches, signals):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = {"archive": [], "member": [], "line_no": [], "payload": []}
            with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as tar:
                for member in tar.getmembers():
                    if not member.isfile():
                        continue
                    name = os.path.basename(member.name)
                    if signals is not None and name.removesuffix(".json") not in signals:
                        continue
                    handle = tar.extractfile(member)
                    if handle is None:
                        continue
                    text = io.TextIOWrapper(handle, encoding="utf-8", errors="replace")
                    for i, line in enumerate(text, start=1):
                        rows["archive"].append(os.path.basename(path))
                        rows["member"].append(name)
                        rows["line_no"].append(i)
                        rows["payload"].append(line.rstrip("\n"))
            if rows["archive"]:
                yield pd.DataFrame({"archive": pd.Series(rows["archive"], dtype=object),
                                    "member": pd.Series(rows["member"], dtype=object),
                                    "line_no": pd.Series(rows["line_no"], dtype="int64"),
                                    "payload": pd.Series(rows["payload"], dtype=object)})


def read_otlp(spark: SparkSession, path: str, signals=None, glob: str = "*.tar.gz") -> DataFrame:
    """Lines of every archive under ``path`` as (archive, member, line_no, payload).

    ``signals`` keeps only members named after them ('traces', 'logs',
    'metrics'); None keeps every regular file (non-payload members such as a
    README are dropped later by the decoders).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    wanted = None if signals is None else set(signals)
    lines = files.mapInPandas(lambda it: _unpack(it, wanted), OTLP_PAYLOADS)
    return lines.repartition(F.col("archive"), F.col("member"), F.col("line_no"))
