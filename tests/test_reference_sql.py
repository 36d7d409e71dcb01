"""Every query with reference SQL returns the same rows as its SQL run in DuckDB."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_rows
from tracelake.plans import (access, analysis, checkout, definitions, discovery, errors, failures, metrics, retention, services,
                             system, timeline, traces)
from tracelake.plans.reference_sql import all_reference_sql

QUERIES = {}
for module in (access, analysis, checkout, definitions, discovery, errors, failures, metrics, retention, services, system, timeline,
               traces):
    for name in dir(module):
        QUERIES.setdefault(name, getattr(module, name))

CASES = sorted(all_reference_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir
    root = data_dir(folder)
    got = QUERIES[name](spark, root).toPandas()
    expected = duckdb_rows(root, all_reference_sql()[name])
    assert_same_rows(got, expected)
