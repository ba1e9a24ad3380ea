"""Compare each deterministic plan with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql

MODULES = (
    "streams",
    "loads",
    "files",
    "upkeep",
    "mobility",
    "questions",
    "monitoring",
    "steps",
)

STATEMENTS = {
    name: (plan, getattr(import_module(f"tripmill.plans.{module}_sql"), name.upper()))
    for module in MODULES
    for name, plan in vars(import_module(f"tripmill.plans.{module}")).items()
    if callable(plan)
    and hasattr(import_module(f"tripmill.plans.{module}_sql"), name.upper())
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures of the selected comparisons on one dataset, run concurrently as each is mostly small Spark jobs."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(plan, sql):
        assert_matches_sql(plan(spark, data_dir), data_dir, sql)

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(compare, *pair)
        for name, pair in STATEMENTS.items()
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
