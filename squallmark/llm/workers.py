"""Memory management for Python workers, which Spark reuses across tasks and operators."""

from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import TypeVar

import pyarrow as pa

Built = TypeVar("Built")


@lru_cache(maxsize=2)
def resident(build: Callable[..., Built], *arguments: Hashable) -> Built:
    """Return ``build(*arguments)`` from a per-worker cache cleared by ``release_worker_memory``."""
    _release_unused_memory()
    return build(*arguments)


def release_worker_memory() -> None:
    """Clear the cache and release unused memory, so usage does not accumulate across operators."""
    resident.cache_clear()
    _release_unused_memory()


def _release_unused_memory() -> None:
    # NumPy and the tokenizer use the system allocator, while Arrow has its own memory pool.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
