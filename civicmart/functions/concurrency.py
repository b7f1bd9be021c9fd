"""Submit independent Spark jobs from several driver threads.

Writes of different outputs (the four marts, thirteen report datasets, failing
checks' rows) do not depend on one another; submitting them together lets the
scheduler fill idle executor slots while a small job waits on its last task.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run every task, at most ``max_workers`` at a time; results by name.  Re-raises the first error."""
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: fut.result() for name, fut in futures.items()}
