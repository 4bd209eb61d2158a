"""Run small checks concurrently, since a single Spark job on tiny data leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> dict[str, Future]:
    """Call ``check`` with the parameters of each selected test that uses the requesting fixture.

    Returns futures keyed by test name; ``Future.result`` re-raises any exception from the check.
    """
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            test.name: pool.submit(check, **test.callspec.params)
            for test in selected_tests
        }
