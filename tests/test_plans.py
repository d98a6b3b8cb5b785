"""Physical plans keep the properties the jobs are designed for: no shuffle
or Python in host classification, map-side combining before every exchange
of the answer aggregates, and Python only where a parser needs it."""

from __future__ import annotations

import pytest

from portolan.plans import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["classify_sites", "score_hosts", "top_sectors", "fallback_sectors",
                                  "country_from_tld", "place_from_host", "normalize_site_urls",
                                  "plan_portal_requests"])
def test_host_rules_are_narrow_projections(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "Exchange" not in plan, plan
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["collect_portal_stats", "profile_portals", "collect_repo_metrics",
                                  "resolve_locations", "geocode_sites", "latest_portal_state",
                                  "portal_growth_trends", "unwrap_responses", "patch_extension_catalog",
                                  "apply_catalog_patches", "detect_language"])
def test_no_python_where_spark_has_the_parser(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["first_usable_answers", "collect_portal_stats", "latest_portal_state",
                                  "portal_growth_trends", "extension_adoption", "discover_extension_repos"])
def test_aggregates_combine_before_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "partial_" in plan, plan


def test_yaml_parser_sees_only_manifest_rows(spark, sf001):
    plan = _plan(jobs.first_usable_answers(spark, sf001))
    python_part = plan[plan.index("ArrowEvalPython"):]
    assert "(endpoint#" in python_part and "= manifest)" in python_part, plan
