"""Every job that has a SQL statement of its result agrees with it."""

from __future__ import annotations

import pytest

from portolan.plans import jobs, oracle, pipelines, upkeep
from tests.compare import duck, same_rows

STATEMENTS = oracle.statements()
JOBS = {name: getattr(jobs, name, None) or getattr(pipelines, f"{name}_job", None) or getattr(upkeep, name, None)
        for name in STATEMENTS}
CHECKED = sorted(n for n, f in JOBS.items() if f is not None)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, sf001, con, name):
    ok, why = same_rows(JOBS[name](spark, sf001), con, STATEMENTS[name])
    assert ok, f"{name}: {why}"


def test_odd_tables_match_sql(spark, data_root):
    """The small copy with nulls, repeated rows and repeated keys agrees too."""
    import os
    odd = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    c = duck(odd)
    bad = []
    for name in CHECKED:
        ok, why = same_rows(JOBS[name](spark, odd), c, STATEMENTS[name])
        if not ok:
            bad.append(f"{name}: {why}")
    assert not bad, "\n".join(bad)


DAY_JOBS = ["collect_repo_metrics", "collect_portal_stats", "patch_extension_catalog",
            "unmatched_metrics", "patch_site_catalog", "portal_totals"]
