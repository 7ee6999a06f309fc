"""Induced suffix sorting of short texts, as far as a fixed depth.

The suffixes at local minima are sorted first. All others follow from them:
going through the sorted suffixes, the one that starts a byte earlier belongs
next in the queue of its first byte. The queues hold positions together with
the length of the prefix that each suffix shares with the one before it, and
move to disk when they outgrow memory.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

BLOCK = 1 << 16
IN_MEMORY = 1 << 22
ENTRY = np.dtype([("at", np.int32), ("shared", np.int8)])


class Queue:
    """Entries in the order of their arrival, beyond a limit in a file that
    goes with the queue."""

    def __init__(self):
        self.blocks: list[np.ndarray | tuple[int, int]] = []
        self.file = None
        self.held = self.read = self.last = 0

    def append(self, at: np.ndarray, shared: np.ndarray) -> None:
        block = np.empty(len(at), ENTRY)
        block["at"], block["shared"] = at, shared
        self.last = int(at[-1])
        self.held += len(block)
        if self.held > IN_MEMORY:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            block = (self.file.tell(), self.file.write(block.tobytes()))
        self.blocks.append(block)

    def _load(self, block: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(block, np.ndarray):
            return block
        self.file.seek(block[0])
        return np.frombuffer(self.file.read(block[1]), ENTRY)

    def waiting(self) -> Iterator[np.ndarray]:
        """Entries from the first on, also those that arrive meanwhile."""
        while self.read < len(self.blocks):
            end = min(len(self.blocks), self.read + 64)
            blocks = [self._load(b) for b in self.blocks[self.read : end]]
            self.read = end
            yield np.concatenate(blocks)

    def backwards(self) -> Iterator[np.ndarray]:
        for block in reversed(self.blocks):
            yield self._load(block)[::-1]


class _Induction:
    """One pass over sorted suffixes, which fills the queues of one type."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, depth: int):
        self.text, self.wanted, self.depth = text, wanted, depth
        self.queues = [Queue() for _ in range(256)]
        # Least common prefix since a queue's last entry came; -1 before any did.
        self.since = np.full(256, -1, np.int64)

    def scan(self, at: np.ndarray, shared: np.ndarray) -> None:
        """Goes on to the suffixes ``at``; ``shared`` has what each has in
        common with the one before it."""
        before = at - 1
        taken = np.flatnonzero((at > 0) & self.wanted[before])
        first = self.text[before[taken]]
        order = np.argsort(first, kind="stable")
        hit, starts = np.unique(first[order], return_index=True)
        rest = np.minimum(self.since, shared.min())
        for byte, own in zip(hit.tolist(), np.split(taken[order], starts[1:]), strict=False):
            least = np.minimum.reduceat(shared[: own[-1] + 1], np.append(0, own[:-1] + 1)).astype(np.int64)
            least[0] = min(least[0], self.since[byte])
            self.queues[byte].append(before[own], np.minimum(least + 1, self.depth))
            rest[byte] = shared[own[-1] + 1 :].min(initial=self.depth)
        self.since = rest


def sorted_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all suffixes in descending order of their first ``depth``
    bytes, and how many each shares with the one before it.

    ``text`` holds texts that each end with a 0, which is nowhere else; that
    of the last one is left out of the result.
    """
    n = len(text)
    change = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1).astype(np.int32)
    run_end = np.repeat(change, np.diff(change, prepend=-1))
    run = np.minimum(run_end - np.arange(n, dtype=np.int32), depth - 1).astype(np.int8) + 1
    rises = (text < np.append(text, 0)[run_end + 1]) | (run_end == n - 1)
    del run_end
    minima = (np.flatnonzero(rises[1:] & ~rises[:-1]) + 1).astype(np.int32)

    padded = np.append(text, np.zeros(depth, np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[minima]
    order = np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")
    minima, shared = minima[order], np.zeros(len(minima), np.int8)
    for start in range(1, len(order), BLOCK):
        own = order[start - 1 : start + BLOCK]
        differ = keys[own[1:]] != keys[own[:-1]]
        shared[start : start + BLOCK] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    del keys, order
    seeds = np.searchsorted(text[minima], np.arange(257))

    falling = _Induction(text, ~rises, depth)
    for byte in range(256):
        queue = falling.queues[byte]
        for block in queue.waiting():
            falling.scan(block["at"], block["shared"])
        own = slice(seeds[byte], seeds[byte + 1])
        if own.start < own.stop:
            common = shared[own].copy()
            common[0] = min(run[queue.last], run[minima[own.start]]) if queue.blocks else 0
            falling.scan(minima[own], common)

    rising, found = _Induction(text, rises, depth), []
    for byte in reversed(range(256)):
        queue, fallen = rising.queues[byte], falling.queues[byte]
        for block in queue.waiting():
            rising.scan(block["at"], block["shared"])
            found.append(block)
        # Backwards, an entry shares with the one before it what that one had noted.
        noted = None
        for block in fallen.backwards():
            block = block.copy()
            if noted is None:
                noted = min(run[queue.last], run[block["at"][0]]) if queue.blocks else 0
            block["shared"], noted = np.append(noted, block["shared"][:-1]), block["shared"][-1]
            rising.scan(block["at"], block["shared"])
            found.append(block)
    result = np.concatenate(found) if found else np.zeros(0, ENTRY)
    return result["at"], result["shared"]
