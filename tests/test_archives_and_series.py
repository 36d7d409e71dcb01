"""Archive reading round trip and the generic metric series functions."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile

import pytest
from pyspark.sql import functions as F

from tracelake.operators import metrics as M
from tracelake.plans import metrics as PM
from tracelake.sources.archives import read_otlp
from tracelake.tables import read_table


def test_read_otlp_round_trip(spark, tiny_dir):
    rows = read_table(spark, tiny_dir, "otlp_payloads").collect()
    folder = tempfile.mkdtemp(prefix="archives-", dir="/tmp")
    by_archive = {}
    for r in rows:
        by_archive.setdefault(r["archive"], {}).setdefault(r["member"], {})[r["line_no"]] = r["payload"]
    for archive, members in by_archive.items():
        with tarfile.open(os.path.join(folder, archive), "w:gz") as tar:
            for member, lines in members.items():
                data = "".join(lines[i] + "\n" for i in sorted(lines)).encode("utf-8")
                info = tarfile.TarInfo(member)
                info.size = len(data)
                tar.addfile(info, io.BytesIO(data))
    got = sorted(tuple(r) for r in read_otlp(spark, folder).collect())
    expected = sorted({(a, m, n, p) for a, ms in by_archive.items() for m, ls in ms.items() for n, p in ls.items()})
    assert got == expected
    only_logs = read_otlp(spark, folder, signals=["logs"]).select("member").distinct().collect()
    assert {r["member"] for r in only_logs} <= {"logs.json"}


def test_metric_series_shapes(spark, small_dir):
    g = read_table(spark, small_dir, "otel_metrics_gauge")
    k = M.metric_series(g, "container.cpu.utilization", "avg", "kpi").first()["value"]
    direct = g.filter("MetricName = 'container.cpu.utilization' AND NOT isnan(Value)").agg(F.avg("Value")).first()[0]
    assert k == pytest.approx(direct)
    t = M.metric_series(g, "container.cpu.utilization", "avg", "table", group_by=["ServiceName"])
    assert t.count() == g.filter("MetricName = 'container.cpu.utilization'").select("ServiceName").distinct().count()
    s = read_table(spark, small_dir, "otel_metrics_sum")
    ts = M.metric_series(s, "system.network.io", "sum", delta=True, per_second=True)
    assert ts.filter(F.col("value") < 0).count() == 0


def test_histogram_series_matches_query(spark, small_dir):
    h = read_table(spark, small_dir, "otel_metrics_histogram")
    a = sorted(tuple(r) for r in M.histogram_series(h, "rpc.server.duration").collect())
    b = sorted(tuple(r) for r in PM.histogram_quantiles_over_time(spark, small_dir).collect())
    assert a == b


def test_reports_have_rows(spark, small_dir):
    from tracelake.plans import reports
    for build, n in ((reports.checkout_report, 12), (reports.access_log_report, 9), (reports.system_metrics_report, 8),
                     (reports.service_tiles, 7), (reports.error_tiles, 5)):
        tiles = build(spark, small_dir)
        assert len(tiles) == n
        for title, df in tiles.items():
            assert df.count() > 0, title
