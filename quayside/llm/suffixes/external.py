"""Arrays and a priority queue that spill to the executor's disk.

Spill files are anonymous and, like Spark's own, last only as long as the task. A retried task starts from scratch.
"""

import mmap
import os
import tempfile
from typing import BinaryIO

import numpy as np

SortedRun = tuple[np.ndarray, np.ndarray]

MAX_RUNS_IN_MEMORY = 48
SAMPLES_PER_POP = 256


def open_spill_file() -> BinaryIO:
    """Open a temporary file in the Spark worker's local spill directory."""
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def memory_map_array(file: BinaryIO, dtype: type) -> np.ndarray:
    file.flush()
    return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)


def allocate_zeros(count: int, dtype: type, memory_items: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if ``count`` exceeds ``memory_items``."""
    if count <= memory_items:
        return np.zeros(count, dtype)
    with open_spill_file() as file:
        file.truncate(count * np.dtype(dtype).itemsize)
        return memory_map_array(file, dtype)


class ExternalPriorityQueue:
    """A priority queue of key-value pairs with distinct keys, pushed and popped in batches.

    Items are stored in sorted runs. Once the in-memory runs exceed ``memory_items`` items, they are merged and spilled
    to disk as a single run, which is then read sequentially. At most ``capacity`` items may be pushed in total.
    """

    def __init__(self, capacity: int, memory_items: int):
        self.capacity = capacity
        self.memory_items = memory_items
        self.spilled = 0
        self._in_memory: list[SortedRun] = []
        self._settled: list[SortedRun] = []
        self._disk: np.ndarray | None = None

    def __bool__(self) -> bool:
        return bool(self._in_memory or self._settled)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add a batch of items. The keys must be sorted in ascending order."""
        if len(keys):
            self._in_memory.append((keys, values))
        if sum(len(run[0]) for run in self._in_memory) > self.memory_items:
            self._spill()
        elif len(self._in_memory) > MAX_RUNS_IN_MEMORY:
            self._in_memory.sort(key=lambda run: -len(run[0]))
            self._in_memory[MAX_RUNS_IN_MEMORY // 2 :] = [
                _merge_runs(self._in_memory[MAX_RUNS_IN_MEMORY // 2 :])
            ]

    def pop(self, count: int) -> SortedRun:
        """Remove and return approximately ``count`` items with the smallest keys, in ascending order."""
        runs = self._in_memory + self._settled
        stride = max(1, count // SAMPLES_PER_POP)
        samples = np.sort(
            np.concatenate([keys[stride - 1 : count : stride] for keys, _ in runs])
        )
        upper_bound = (
            samples[count // stride - 1]
            if len(samples) >= count // stride
            else np.iinfo(np.int64).max
        )
        popped_runs = []
        for tier in (self._in_memory, self._settled):
            splits = [
                (
                    keys,
                    values,
                    keys[: count + stride].searchsorted(upper_bound, "right"),
                )
                for keys, values in tier
            ]
            popped_runs += [
                (keys[:split_index], values[:split_index])
                for keys, values, split_index in splits
                if split_index
            ]
            tier[:] = [
                (keys[split_index:], values[split_index:])
                for keys, values, split_index in splits
                if split_index < len(keys)
            ]
        return _merge_runs(popped_runs)

    def put_back(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Requeue the tail of the last popped batch. It will be needed again soon, so it is never spilled."""
        self._settled.append((keys, values))

    def _spill(self) -> None:
        if self._disk is None:
            self._disk = allocate_zeros(2 * self.capacity, np.int64, 0).reshape(2, -1)
        keys, values = _merge_runs(self._in_memory)
        run = self._disk[:, self.spilled : self.spilled + len(keys)]
        run[0], run[1] = keys, values
        self._settled.append((run[0], run[1]))
        self._in_memory, self.spilled = [], self.spilled + len(keys)


def _merge_runs(runs: list[SortedRun]) -> SortedRun:
    keys, values = map(np.concatenate, zip(*sorted(runs, key=lambda run: run[0][0])))
    order = np.argsort(keys, kind="stable")
    return keys.take(order), values.take(order)
