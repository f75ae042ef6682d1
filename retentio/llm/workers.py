"""Memory of Python workers, which outlive their tasks."""

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa


def gives_memory_back(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches return its memory to the system when it ends.

    Spark keeps its Python workers for later tasks, and what allocators hold on
    to would count against an executor for as long.
    """

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has it.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run
