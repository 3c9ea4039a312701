"""Every report with reference SQL equals it, on the small and on the dirty tables."""

from __future__ import annotations

import os

import pytest

from lineworks.plans import reports, reports_sql
from oracle import compare, duck

CASES = sorted(n[:-4].lower() for n in dir(reports_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    base = os.path.join(data_root, request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference(spark, dataset, name):
    base, con = dataset
    ok, msg = compare(getattr(reports, name)(spark, base), con,
                      getattr(reports_sql, name.upper() + "_SQL"))
    assert ok, msg
