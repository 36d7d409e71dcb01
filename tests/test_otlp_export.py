"""Exported archive lines decode to the stored rows."""

import gzip
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.frames import rows_of
from tracelake.plans.ingest import export_otlp_archive
from tracelake.sources import otlp as O
from tracelake.sources.otlp_export import archive_lines, log_records
from tracelake.tables import SCHEMAS, read_table


def counted(df, columns):
    return Counter(rows_of(df.select(*columns).toPandas()))


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_decoding_the_export_gives_the_stored_rows(spark, request, folder, tmp_path):
    root = request.getfixturevalue(folder)
    lines = export_otlp_archive(spark, root, f"{tmp_path}/export")
    for table, decode in (("otel_traces", O.decode_traces), ("otel_logs", O.decode_logs)):
        signal = table[5:]
        stored = read_table(spark, root, table)
        decoded = decode(O.parse_payloads(lines.where(f"member = '{signal}.json'"), signal))
        columns = [c for c in SCHEMAS[table].names if c not in ("Timestamp", "TimestampTime", "ServiceName")]
        assert counted(decoded, columns) == counted(stored, columns)
        times = sorted(r["TimestampNs"] for r in stored.select("TimestampNs").collect())
        own = lines.where(f"member = '{signal}.json'").orderBy("line_no").collect()
        assert [(r["line_no"], r["ts_ns"], r["records"]) for r in own] == [
            (i // 50 + 1, times[i], len(times[i:i + 50])) for i in range(0, len(times), 50)]
    written = spark.read.text(f"{tmp_path}/export")
    assert counted(written, ["member", "value"]) == counted(lines, ["member", "payload"])


def test_records_of_one_resource_share_an_entry(spark):
    rows = [{"TimestampNs": i, "Body": f"line {i}\n\"é\"", "ResourceAttributes": {"service.name": "ab"[i % 2], "n": None},
             "LogAttributes": None, "ScopeName": "s", "SeverityNumber": 9} for i in range(5)]
    logs = spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS["otel_logs"].names) for r in rows], SCHEMAS["otel_logs"])
    envelope = ("resourceLogs", "scopeLogs", "logRecords")
    payload = json.loads(archive_lines(log_records(logs), "logs.json", envelope).first()["payload"])
    assert sorted(len(r["scopeLogs"][0]["logRecords"]) for r in payload["resourceLogs"]) == [2, 3]
    assert archive_lines(log_records(logs.limit(0)), "logs.json", envelope).count() == 0


def test_written_lines_are_compressed_and_in_order(spark, small_dir, tmp_path):
    lines = export_otlp_archive(spark, small_dir, f"{tmp_path}/export")
    written = 0
    for member in ("traces.json", "logs.json"):
        files = sorted((tmp_path / "export" / f"member={member}").glob("part-*"))
        written += sum(f.stat().st_size for f in files)
        found = [line for f in files for line in gzip.decompress(f.read_bytes()).decode().splitlines()]
        assert found == [r["payload"] for r in lines.where(f"member = '{member}'").orderBy("line_no").collect()]
    assert written * 4 < lines.agg(F.sum(F.length("payload"))).first()[0]
