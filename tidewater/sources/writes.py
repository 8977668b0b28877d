"""Submit independent writes as concurrent Spark jobs.

Writing several tables one after another leaves the cluster idle during each job's tail and
scheduling gaps; submitting them from a few threads lets their stages interleave. Each write is still
one atomic Spark job with its own output commit.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(actions: dict[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run the named actions on a small thread pool; returns their results by name.

    The first failure is raised after all actions have finished or failed.
    """
    if len(actions) <= 1 or workers <= 1:
        return {name: fn() for name, fn in actions.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        results, error = {}, None
        for name, fut in futures.items():
            try:
                results[name] = fut.result()
            except Exception as exc:
                error = error or exc
        if error is not None:
            raise error
        return results
