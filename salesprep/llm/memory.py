"""Limit the memory footprint of reused Python workers.

Arrow and NumPy use separate allocators, and neither can reuse memory freed by the other. Unless
that memory is released, a worker running several operators grows to the sum of their peak usage.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa

# malloc_trim is only available in glibc.
_MALLOC_TRIM = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_memory() -> None:
    """Release unused pages from both allocators to the operating system."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(0)


def iter_with_memory_release[Batch](batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield the batches, releasing unused memory before each one and after the last."""
    for batch in batches:
        release_memory()
        yield batch
    release_memory()
