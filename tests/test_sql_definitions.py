"""Tests that each deterministic job matches its SQL definition on sample, edge-case and empty datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from takthouse.definitions import get_definition
from takthouse.models import features
from takthouse.reports import downtime
from takthouse.streaming import findings
from takthouse.warehouse import loads
from tests.comparison import run_sql

# Surrogate key values are arbitrary. The warehouse tests check their properties.
SURROGATE_KEYS = ("defect_id", "parent_defect_id", "dim_key", "parent_key")


@pytest.fixture(scope="module", params=["sample_plant", "awkward_plant", "empty_plant"])
def plant(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, plant) -> Iterator[dict[Callable, Future]]:
    """Yield a future for each selected job. Jobs run concurrently because query planning dominates on small tables."""
    tests = [
        item
        for item in request.session.items
        if "results" in item.fixturenames and item.module is request.module
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        job: pool.submit(lambda job: job(spark, plant).toArrow(), job) for job in jobs
    }
    pool.shutdown(cancel_futures=True)


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError):
        get_definition("no_such_statement")
