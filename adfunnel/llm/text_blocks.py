"""Vectorised words and rolling hashes over Arrow text columns.

Texts of a batch lie in one UTF-8 buffer. They are cut into blocks of whole texts of about
`BLOCK_BYTES`, so that the arrays of a block stay small whatever the batch holds; only a longer
text makes a longer block. All arithmetic wraps modulo 2^64 and is equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def char_table(chars: bytes, inside: bool = True) -> np.ndarray:
    """Boolean table over byte values: True for `chars`, or for all others if not `inside`."""
    table = np.full(256, not inside)
    table[list(chars)] = inside
    return table


#: Bytes of words that are cut at ASCII white space.
SPACED_WORD = char_table(b" \t\n\v\f\r", inside=False)
#: Bytes of words made of small ASCII letters, digits and everything beyond ASCII.
PLAIN_WORD = char_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
#: Maps ASCII capitals to small letters.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that nearby ones end up unrelated."""
    x = values + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """`counts[i]` whole numbers from `starts[i]` on, for every i."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class _Powers:
    """Powers of a base and of its inverse, grown as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), BLOCK_BYTES + 1)
            steps = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = (np.multiply.accumulate(s) for s in steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


class RollingHash:
    """Hashes of any ranges of a sequence of unsigned values, by prefix sums of a polynomial."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self._sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash of every range of `width` values, in order of its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._down[:n])


@dataclass
class TextBlock:
    """Whole texts lying one after another. `offsets` has one entry more than there are texts."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def words(self, table: np.ndarray = SPACED_WORD) -> Words:
        inside = table[self.data]
        before = np.zeros(len(inside), bool)
        before[1:] = inside[:-1]
        edges = self.offsets[(self.offsets < len(inside))]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), bool)
        after[:-1] = inside[1:]
        after[self.offsets[self.offsets > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Byte ranges of a block's words; words `first[i]` to `first[i + 1]` belong to text i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return RollingHash(data).ranges(self.starts, self.ends)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string column; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end
