"""Workers give freed memory back when a task ends."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from wattpanel.llm.memory import released

STATUS = Path("/proc/self/smaps_rollup")


def held_mb() -> float:
    return sum(map(int, re.findall(r"\nPss_Anon:\s+(\d+)", STATUS.read_text()))) / 1024


@pytest.mark.skipif(not STATUS.exists(), reason="memory is read from /proc")
def test_freed_memory_is_given_back():
    def work(batches):
        for batch in batches:
            arrays = [np.ones(12_500) for _ in range(2000)]  # 200 MB in pieces that the allocator keeps
            last = np.ones(12_500)  # stands above them in the heap, so that they can't just be cut off
            kept.append(last)
            del arrays
            yield batch

    kept: list = []
    batch = pa.RecordBatch.from_pydict({"x": [1]})
    before = held_mb()
    assert list(released(work)(iter([batch]))) == [batch]
    assert held_mb() - before < 50
    assert list(work(iter([batch]))) == [batch]
    assert held_mb() - before > 100
