"""Keep Python workers small: they outlive their tasks, and so does memory that they have freed but kept."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Give memory that this process has freed back to the system, from Arrow's pool and from numpy's arrays."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it; other C libraries keep less
    if trim:
        trim(0)


def then_release(step: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    """`step` on a group's tables, which leaves no unused memory behind."""
    out = step(*tables)
    release_memory()
    return out


def released(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """`work` over a task's batches, which leaves no unused memory behind when the task ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release_memory()

    return run
