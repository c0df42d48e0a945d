"""Passes over the UTF-8 bytes of many texts at once, vectorised with NumPy.

Tasks get texts as Arrow columns, whose bytes already lie end to end. The
helpers cut a column into blocks of a quarter of a megabyte, so that the
working arrays stay small however long the column is, and hash any stretch of a
block in constant time from prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from decisio.llm.common import Kept

BLOCK_BYTES = 1 << 18
TWO64 = 1 << 64


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts: (rows, bytes, bounds of each text in them).

    A block holds at least one text and otherwise at most ``most`` bytes. NULL
    texts are empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most, "right")) - 1)
        yield slice(first, last), data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@Kept
def power_tables(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2**bits`` powers of ``base`` and of its inverse, modulo 2**64."""
    both = []
    for step in (base, pow(base, -1, TWO64)):
        row = np.full(1 << bits, step, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``base`` and of its inverse for at least ``size`` places; blocks of similar size share their tables."""
    return power_tables(base, max(BLOCK_BYTES.bit_length(), size.bit_length()))


class SpanHash:
    """Polynomial hashes, modulo 2**64, of any stretch of a block of bytes."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self.values = random.integers(0, TWO64, 256, np.uint64)
        self.base = int(random.integers(0, TWO64, dtype=np.uint64)) | 5

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums that ``spans`` and ``windows`` read."""
        up, _ = powers(self.base, len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * up[: len(data)], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        _, down = powers(self.base, len(sums))
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position that has so many left."""
        _, down = powers(self.base, len(sums))
        count = len(sums) - width
        return mix((sums[width:] - sums[:count]) * down[:count])
