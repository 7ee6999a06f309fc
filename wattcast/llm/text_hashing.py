"""Hashes of words and word shingles for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
# Bytes of text hashed in one step; a longer text makes a step of its own.
STEP = 2 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (the finisher of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def steps(starts: np.ndarray, size: int = STEP) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each."""
    first = 0
    while first < len(starts) - 1:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts that lie in a row in ``data``, and the
    number of words before each text."""
    space = _IS_SPACE[data]
    after = np.ones(len(data) + 1, bool)  # a word can start here: after space or at a text's start
    after[1:] = space
    after[starts] = True
    begins = np.flatnonzero(~space & after[:-1])
    # Steps from one word start to the next, spaces included, which count as 0.
    lengths = np.diff(begins, append=len(data))
    place = np.arange(begins[0] if len(begins) else 0, len(data)) - np.repeat(begins, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)) + 1, _ODD))
    lead = begins[0] if len(begins) else len(data)
    values = np.where(space[lead:], np.uint64(0), _BYTES[data[lead:]] * powers[place])
    hashes = np.add.reduceat(values, begins - lead) if len(begins) else np.zeros(0, np.uint64)
    return mix(hashes), np.searchsorted(begins, starts)


def shingles(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text of each. A shorter text
    with words has one, of them all."""
    hashes, first = word_hashes(data, starts)
    counts = np.diff(first)
    padded = np.append(hashes, np.zeros(SHINGLE - 1, np.uint64))
    factor = np.multiply.accumulate(np.full(SHINGLE, _ODD))
    sums = sum(padded[j : j + len(hashes)] * factor[j] for j in range(SHINGLE))
    text = np.repeat(np.arange(len(counts)), counts)
    kept = np.arange(len(hashes)) - first[text] <= counts[text] - SHINGLE
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        own = hashes[first[i] : first[i + 1]]
        sums[first[i]], kept[first[i]] = (own * factor[: len(own)]).sum(), True
    return mix(sums[kept]), text[kept]


def byte_runs(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` bytes, by its start."""
    sums, width = _BYTES[data], 1
    found, covered = None, 0
    while True:
        if length & width:
            # The part for this bit stands before what is covered already.
            found = sums if found is None else sums[: len(found) - width] * _power(covered) + found[width:]
            covered += width
        if covered == length:
            return mix(found[: len(data) - length + 1])
        sums, width = sums[:-width] * _power(width) + sums[width:], 2 * width


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_ODD), n, 1 << 64))
