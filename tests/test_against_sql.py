"""Check that every analysis with a DuckDB reference query returns exactly the same rows as that query."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from hailgrid.plans import catalog
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.session import collect_concurrently


def get_reference_sql(analysis) -> str | None:
    """Return the reference SQL for ``module.name`` from ``module_sql.NAME``, or None if it is not defined."""
    sql_module_name = f"{analysis.__module__}_sql"
    return find_spec(sql_module_name) and getattr(
        import_module(sql_module_name), analysis.__name__.upper(), None
    )


ANALYSES = {
    name: (analysis, sql)
    for name, analysis in catalog.discover_analyses().items()
    if (sql := get_reference_sql(analysis))
}
CASES = [(name, "awkward_dir") for name in ANALYSES]
CASES += [(name, "sample_dir") for name in ANALYSES if "stages" not in name]


@pytest.fixture(scope="module")
def results(request, spark):
    """Compute the results of all selected test cases concurrently."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_cases = (
        item.callspec.params for item in module_tests if "results" in item.fixturenames
    )
    jobs = {
        (case["name"], case["data"]): partial(
            ANALYSES[case["name"]][0], spark, request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    return collect_concurrently(spark, jobs)


def test_discovers_reference_sql():
    assert {
        "cells.gi_star_scores",
        "zones.zone_overlaps",
        "study_stages.colocation",
    } <= ANALYSES.keys()


@pytest.mark.parametrize(("name", "data"), CASES)
def test_analysis_matches_reference_sql(name, data, results, request):
    assert_same_rows(
        results[name, data].result(),
        run_duckdb_query(request.getfixturevalue(data), ANALYSES[name][1]),
    )
