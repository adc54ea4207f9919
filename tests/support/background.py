"""Run parametrized test cases concurrently, since small Spark jobs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

MAX_WORKERS = 6


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` for the ``name`` parameter of each selected test that uses this fixture."""
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(MAX_WORKERS)
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)
