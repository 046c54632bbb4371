"""Every query that has reference SQL returns the same rows as DuckDB running that SQL.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows,
repeated keys).  Approximate queries are checked against their stated
error bounds instead.
"""

from __future__ import annotations

import math

import pytest

from tessera.jobs import assistant, clinical, sales
from tessera.reference_sql import reference_sql
from tests.compare import diff, duck
from tests.conftest import data_dir

JOBS = {}
for module in (sales, clinical, assistant):
    for name in dir(module):
        if not name.startswith("_") and callable(getattr(module, name)):
            JOBS[name] = getattr(module, name)

SQL = reference_sql()
APPROX = {"approx_distinct_patients_per_test"}
EXACT = sorted(n for n in SQL if n not in APPROX)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, folder, name):
    problems = diff(JOBS[name](spark, folder), duck(folder), SQL[name])
    assert not problems, problems


def test_approx_distinct_within_ten_percent(spark, folder):
    got = {r[0]: r[1] for r in clinical.approx_distinct_patients_per_test(spark, folder).collect()}
    exact = dict(duck(folder).sql(SQL["approx_distinct_patients_per_test"]).fetchall())
    assert got.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.1 * v


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    return any(abs(r - target) <= 0.01 * n for r, v in enumerate(values, 1) if v == got)


def test_approx_quantiles_within_rank_band(spark, folder):
    con = duck(folder)
    base = SQL["lab_test_stats"].split("SELECT l.lab_test_id")[0]
    rows = con.sql(base + " SELECT lab_test_id, CAST(lab_value AS DOUBLE) FROM c_labs "
                          "WHERE lab_value IS NOT NULL").fetchall()
    per = {}
    for k, v in rows:
        per.setdefault(k, []).append(v)
    for r in clinical.approx_lab_value_quantiles(spark, folder).collect():
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(per[r.lab_test_id], q, got)
    base = SQL["customer_totals"].split("SELECT c.FirstName")[0]
    totals = [v for (v,) in con.sql(base + " SELECT CAST(sum(amount) AS DOUBLE) FROM s_lines "
                                           "GROUP BY CustomerID").fetchall()]
    r = sales.approx_customer_total_quantiles(spark, folder).first()
    for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
        assert _rank_ok(totals, q, got)
