"""Hashes of word runs for many texts at once, in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; numbers per word take several times as much memory.
BATCH_BYTES = 3_000_000
# Bytes hashed at a time.
PIECE = 1 << 15
# Rows of an Arrow batch copied at a time.
FEW_ROWS = 256
RNG = np.random.default_rng(7)
# Two independent polynomial hashes modulo 2 ** 64: a random number per byte value and an odd multiplier.
BYTE_VALUES = RNG.integers(0, 2**64, (2, 256), dtype=np.uint64)
MULTIPLIERS = RNG.integers(0, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of hashes evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class WordRuns:
    """Words of several texts, end to end, with the hash of any run of words.

    ``data`` has every word followed by one space; word ``i`` lies at ``starts[i]:ends[i]``. Two
    runs have equal hashes if they are equal, and else with odds of about 2 ** -64 per hash.
    """

    def __init__(self, data: bytes, n_hashes: int = 1):
        self.data = np.frombuffer(data, np.uint8)
        self.ends = np.flatnonzero(self.data == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(self.ends) else self.ends
        self.sums = [self._sums(v, int(m)) for v, m in zip(BYTE_VALUES[:n_hashes], MULTIPLIERS[:n_hashes])]

    def _sums(self, values: np.ndarray, multiplier: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, the polynomial up to its start and to its end, and what makes a run's hash independent of its place.

        Bytes are taken piece by piece, so that only numbers per word stay and the rest fits a processor's cache.
        """
        inverse = pow(multiplier, -1, 2**64)
        powers, inverses = (np.full(PIECE, x, np.uint64) for x in (multiplier, inverse))
        for x in (powers, inverses):
            x[0] = 1
            np.cumprod(x, out=x)
        before, until, back = (np.zeros(len(self.ends), np.uint64) for _ in range(3))
        total = np.zeros(PIECE + 1, np.uint64)
        for lo in range(0, len(self.data), PIECE):
            piece = self.data[lo : lo + PIECE]
            shifted = values[piece] * powers[: len(piece)] * np.uint64(pow(multiplier, lo, 2**64))
            np.cumsum(shifted, out=total[1 : len(piece) + 1])
            total[1 : len(piece) + 1] += total[0]
            i, j = np.searchsorted(self.starts, (lo, lo + PIECE))
            before[i:j] = total[self.starts[i:j] - lo]
            # Dividing by the power at its start makes a run's hash independent of its place.
            back[i:j] = inverses[self.starts[i:j] - lo] * np.uint64(pow(inverse, lo, 2**64))
            i, j = np.searchsorted(self.ends, (lo, lo + PIECE))
            until[i:j] = total[self.ends[i:j] - lo]
            total[0] = total[len(piece)]
        return before, until, back

    def hash(self, first: np.ndarray, last: np.ndarray, which: int = 0) -> np.ndarray:
        """Hashes of the runs from words ``first`` to words ``last``, both included."""
        before, until, back = self.sums[which]
        return mixed((until[last] - before[first]) * back[first])


def few_rows(tables: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of a few. Spark's batches hold thousands of texts, and a copy of a whole one takes as much memory again."""
    for table in tables:
        for start in range(0, table.num_rows, FEW_ROWS):
            yield table.slice(start, FEW_ROWS)


def batches(
    rows: Iterable[tuple], text: int, lower: bool = False, size_limit: int = BATCH_BYTES
) -> Iterator[tuple[list[tuple], bytes, np.ndarray]]:
    """Rows in batches of bounded text size: the rows, their words end to end, and the number of words of each.

    ``text`` is the place of the text, as UTF-8 bytes or None, in a row; ``lower`` turns A to Z into
    lower case and leaves other characters alone. A batch ends with the text that takes it to ``size_limit`` bytes.
    """
    kept, parts, counts, size = [], [], [], 0
    for row in rows:
        data = row[text] or b""
        words = (data.lower() if lower else data).split()
        kept.append(row[:text] + row[text + 1 :])
        counts.append(len(words))
        if words:
            parts.append(b" ".join(words))
            size += len(parts[-1])
        if size >= size_limit:
            yield kept, b" ".join(parts) + b" ", np.array(counts)
            kept, parts, counts, size = [], [], [], 0
    if kept:
        yield kept, b" ".join(parts) + b" " if parts else b"", np.array(counts)
