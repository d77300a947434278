"""Run parametrized test bodies concurrently, since a single small Spark query leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_NUM_THREADS = 4


@contextmanager
def running_ahead(
    request: pytest.FixtureRequest, body: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``body(**params)`` for each selected test that uses the calling fixture, and yield futures by node ID."""
    pool = ThreadPoolExecutor(_NUM_THREADS)
    tests = [test for test in request.session.items if test.module is request.module]
    try:
        yield {
            test.nodeid: pool.submit(body, **test.callspec.params)
            for test in tests
            if request.fixturename in test.fixturenames
        }
    finally:
        pool.shutdown(cancel_futures=True)
