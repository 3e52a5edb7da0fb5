"""Memory that Spark's Python workers hold between tasks.

Spark keeps its workers for later tasks, more of them than an executor has cores.
What an idle one has freed but not given back still counts against the executor.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)
    if trim:
        trim(0)


def frugal(task: Callable) -> Callable:
    """task, a function for mapInArrow or applyInArrow, that gives memory back when it is through.

    Spark tells by the number of arguments what it has to pass, so that stays the same."""
    if inspect.isgeneratorfunction(task):

        def run(batches):
            yield from task(batches)
            give_back()

    elif len(inspect.signature(task).parameters) == 2:

        def run(left, right):
            found = task(left, right)
            give_back()
            return found

    else:

        def run(group):
            found = task(group)
            give_back()
            return found

    return run
