"""Task-local, disk-backed arrays and priority queues.

The backing files are anonymous, so nothing else can depend on them and they are cleaned up when
the task ends, even if its process is killed.
"""

import mmap
import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from worklens.llm.arrays import is_run_start


@dataclass(frozen=True)
class Workspace:
    """A task's spill settings: a mounted ``folder`` and the in-memory ``batch`` size in records.

    If ``folder`` is None, files are backed by the operating system's virtual memory.
    """

    folder: str | None
    batch: int = 2**16

    def new_file(self) -> BinaryIO:
        """Create an empty temporary file that exists while it is open or memory-mapped."""
        if self.folder is None:
            return open(os.memfd_create("spill"), "w+b")
        return tempfile.TemporaryFile(dir=self.folder)

    def new_array(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Create a zero-filled, memory-mapped array."""
        with self.new_file() as file:
            file.truncate(max(length, 1) * np.dtype(dtype).itemsize)
            return memory_map(file, dtype)[:length]

    def batches(self, length: int) -> Iterator[slice]:
        """Yield batch-sized slices that cover an array of the given length."""
        return (
            slice(start, min(start + self.batch, length))
            for start in range(0, length, self.batch)
        )


def memory_map(file: BinaryIO, dtype: DTypeLike) -> np.ndarray:
    """Memory-map a file as an array that stays valid after the file is closed."""
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


class SpillablePriorityQueue:
    """A priority queue of records with integer priorities; ties are popped in FIFO order.

    A few batches are buffered in memory. When the buffer overflows, each priority's records are
    appended to a spill file as one run, and the runs are read back in order.
    """

    _BATCHES_HELD = 4

    def __init__(self, file: BinaryIO, dtype: np.dtype, batch: int):
        self._file, self._dtype = file, dtype
        self._batch_bytes = batch * dtype.itemsize
        self._held: dict[int, deque[bytes]] = defaultdict(deque)
        self._runs: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._held_bytes = self.spilled_bytes = 0

    def lowest(self) -> int | None:
        """Return the lowest priority value in the queue, or None if it is empty."""
        return min(self._held.keys() | self._runs.keys(), default=None)

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Enqueue records. This is fastest when records of equal priority are contiguous."""
        run_starts = np.flatnonzero(is_run_start(priorities)).tolist()
        for start, end in pairwise([*run_starts, len(records)]):
            self._held[int(priorities[start])].append(records[start:end].tobytes())
        self._held_bytes += records.nbytes
        if self._held_bytes > self._BATCHES_HELD * self._batch_bytes:
            self._spill()

    def pop(self, priority: int) -> np.ndarray:
        """Dequeue the oldest records for ``priority``: at least a batch, or all if fewer remain."""
        runs = self._runs[priority]
        buffered = self._held[priority]
        result = bytearray()
        while runs and len(result) < self._batch_bytes:
            offset, size = runs.popleft()
            self._file.seek(offset)
            result += self._file.read(size)
        while buffered and len(result) < self._batch_bytes:
            self._held_bytes -= len(buffered[0])
            result += buffered.popleft()
        for queues in (self._runs, self._held):
            if not queues[priority]:
                del queues[priority]
        return np.frombuffer(result, self._dtype)

    def _spill(self) -> None:
        self._file.seek(self.spilled_bytes)
        for priority, chunks in self._held.items():
            size = self._file.write(b"".join(chunks))
            self._runs[priority].append((self.spilled_bytes, size))
            self.spilled_bytes += size
        self._held.clear()
        self._held_bytes = 0
