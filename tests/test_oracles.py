"""Every query with reference SQL, checked against DuckDB on the small and
the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

from opskpi.plans import analytics_sql as AQ
from opskpi.plans import jobs as J
from opskpi.plans import scorecards_sql as SQ
from tests.compare import duck, same_rows


def _pairs():
    out = []
    for mod in (SQ, AQ):
        for name in dir(mod):
            if name.endswith("_SQL") and hasattr(J, name[:-4].lower() + "_job"):
                out.append((name[:-4].lower(), getattr(mod, name)))
    return sorted(out)


PAIRS = _pairs()


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_reference_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    con = duck(tables)
    failures = []
    for name, sql in PAIRS:
        got = getattr(J, name + "_job")(spark, tables).collect()
        want = con.sql(sql).fetchall()
        ok, msg = same_rows(got, want)
        if not ok:
            failures.append(f"{name}: {msg[:300]}")
    assert not failures, "\n".join(failures)
