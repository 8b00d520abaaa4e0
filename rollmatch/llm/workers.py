"""Memory cleanup for Python workers, which are reused and would retain their peak batch memory."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

from rollmatch.in_task import register_pickle_by_value

register_pickle_by_value(__name__)


def release_memory() -> None:
    """Release unused memory to the OS from both Arrow's pool and ``malloc`` (used by NumPy)."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def tidy(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory before and after it runs."""

    @wraps(work)
    def wrapper(batches):
        release_memory()
        yield from work(batches)
        release_memory()

    return wrapper
