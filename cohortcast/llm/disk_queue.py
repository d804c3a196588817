"""Arrays and a priority queue that spill to disk when they exceed a memory budget.

Spill files are anonymous and owned by a single task, so nothing is left behind even if the executor is lost.
"""

import heapq
import io
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings. A structure that exceeds ``memory_bytes`` spills to ``folder``, or raises if none is set.

    ``block`` is the number of items processed at a time and must be a power of two.
    """

    folder: str | None = None
    memory_bytes: int = 48 << 20
    block: int = 1 << 16

    def new_file(self) -> BinaryIO:
        if self.folder is None:
            raise MemoryError(
                f"a shard needs more than {self.memory_bytes} bytes; name a mounted folder to spill to"
            )
        return tempfile.TemporaryFile(dir=self.folder)

    def is_exceeded_by(self, size_bytes: int) -> bool:
        return size_bytes > self.memory_bytes

    def blocks(self, count: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, count))
            for start in range(0, count, self.block)
        )


def opaque(records: np.ndarray) -> np.ndarray:
    """View records as raw bytes so that NumPy copies them whole rather than field by field."""
    return records.view(f"V{records.itemsize}")


class SpillableArray:
    """An array built by appending, then read from its buffer or memory-mapped if it spilled to disk."""

    def __init__(
        self, spill: SpillConfig, dtype: DTypeLike, chunks: Iterable[np.ndarray] = ()
    ):
        self.spill = spill
        self.dtype = dtype
        self.store = io.BytesIO()
        for chunk in chunks:
            self.append(chunk)

    def append(self, values: np.ndarray) -> None:
        self.store.write(np.ascontiguousarray(values, self.dtype).tobytes())
        if isinstance(self.store, io.BytesIO) and self.spill.is_exceeded_by(
            self.store.tell()
        ):
            buffer, self.store = self.store, self.spill.new_file()
            self.store.write(buffer.getbuffer())

    def finish(self) -> np.ndarray:
        if isinstance(self.store, io.BytesIO):
            return np.frombuffer(self.store.getbuffer(), self.dtype)
        with self.store as file:
            file.flush()
            return np.asarray(np.memmap(file, self.dtype))


class DiskQueue:
    """A spillable priority queue of records of one ``dtype``, FIFO within each priority."""

    def __init__(self, spill: SpillConfig, dtype: DTypeLike = np.int64):
        self.spill = spill
        self.dtype = dtype
        self.file = None
        self.held = 0
        self.priorities: list[int] = []
        # Runs of records per priority. Each run is an in-memory array or a byte range in the spill file.
        self.runs: dict[int, deque[np.ndarray | range]] = {}

    def push(self, priority: int, records: np.ndarray) -> None:
        if priority not in self.runs:
            self.runs[priority] = deque()
            heapq.heappush(self.priorities, priority)
        self.runs[priority].append(opaque(records).copy())
        self.held += records.nbytes
        if self.spill.is_exceeded_by(self.held):
            self._write_out()

    def _write_out(self) -> None:
        """Spill the records that will be dequeued last until half the memory budget is free."""
        self.file = self.file or self.spill.new_file()
        for priority in sorted(self.runs, reverse=True):
            runs, runs_to_spill = self.runs[priority], []
            while runs and isinstance(runs[-1], np.ndarray):
                runs_to_spill.append(runs.pop())
            if runs_to_spill:
                records = np.concatenate(runs_to_spill[::-1])
                start = self.file.seek(0, io.SEEK_END)
                self.file.write(records)
                runs.append(range(start, start + records.nbytes, records.itemsize))
                self.held -= records.nbytes
            if not self.spill.is_exceeded_by(2 * self.held):
                return

    def _read(self, run: np.ndarray | range) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self.held -= run.nbytes
            return run
        self.file.seek(run.start)
        return np.frombuffer(self.file.read(run.stop - run.start), f"V{run.step}")

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (priority, records) in ascending order, up to a block at a time. Pushing while draining is allowed."""
        while self.priorities:
            priority = self.priorities[0]
            runs = self.runs[priority]
            chunks = []
            remaining = self.spill.block
            while runs and remaining:
                run = runs.popleft()
                if len(run) > remaining:
                    runs.appendleft(run[remaining:])
                chunks.append(self._read(run[:remaining]))
                remaining -= len(chunks[-1])
            if not runs:
                del self.runs[heapq.heappop(self.priorities)]
            yield priority, np.concatenate(chunks).view(self.dtype)
        if self.file:
            self.file.close()
